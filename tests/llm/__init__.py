"""Tests for the corpus operators. All texts, names, numbers, keys and chat turns are synthetic."""
