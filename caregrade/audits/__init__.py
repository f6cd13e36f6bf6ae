"""Data quality checks for source tables, scoring stages and releases."""
