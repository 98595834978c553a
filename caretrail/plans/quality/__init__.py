"""Data quality checks for stored tables and delivered files."""
