"""Corpus operators for training data: tokens, quality, duplicates, packing, search."""
