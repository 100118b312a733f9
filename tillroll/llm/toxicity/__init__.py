"""A toxicity classifier trained to be invariant to identity terms."""
