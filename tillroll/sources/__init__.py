"""Readers for the shop's Parquet dataset and CSV files."""
