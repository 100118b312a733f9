"""Near-duplicate detection using MinHash sketches, tiled comparisons and connected components."""
