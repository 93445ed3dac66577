"""DataFrame -> DataFrame operators over readings, grid rows and features."""
