"""Structured Streaming jobs over credit deliveries: continuous loading of the processed store and its
reports, and arrival counts per day and file."""
