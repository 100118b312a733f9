"""Sinks for writing results to Spark catalog tables and relational databases."""
