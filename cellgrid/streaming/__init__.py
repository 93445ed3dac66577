"""Structured Streaming over deliveries of raw readings arriving as files."""
