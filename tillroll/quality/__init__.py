"""Data quality checks and reports. None of them modifies a table."""
