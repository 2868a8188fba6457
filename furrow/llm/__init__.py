"""Operators that prepare text corpora for training language models. Nothing else in furrow depends on them."""
