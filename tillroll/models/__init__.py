"""Models trained on event data. Results are deterministic for a given input."""
