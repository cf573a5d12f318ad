"""Reading the raw upload tables and storing derived tables."""
