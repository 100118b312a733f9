"""Detect and mask credentials: regexes extract candidates, and a random forest filters out false positives.

Implemented entirely with DataFrame operations; no rows pass through Python.
"""
