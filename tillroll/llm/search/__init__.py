"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015)."""
