"""Batch jobs. Each reads files or tables, publishes tables to a warehouse and returns a report."""
