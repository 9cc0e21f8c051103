"""Operators that prepare text corpora, page archives and vectors for training language models."""
