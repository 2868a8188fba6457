"""Domain-agnostic DataFrame operators that produce exact results on skewed data."""
