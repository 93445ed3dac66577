"""Reading raw deliveries and stored tables."""
