"""Shared utilities for corpus operators: array helpers, row keys, packed shuffles, tiling and connected components."""
