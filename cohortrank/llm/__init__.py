"""Operators that prepare text corpora for training: filters, fingerprints, scores and tokens."""
