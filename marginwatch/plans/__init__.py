"""Jobs: each reads a dataset folder, composes operators and returns or stores results."""
