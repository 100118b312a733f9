"""Tillroll turns a web shop's raw event logs and item catalog into clean, audited Spark tables."""

__version__ = "0.1.0"
