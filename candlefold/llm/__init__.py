"""Operators that prepare text corpora: fingerprints, filters, near-duplicates, tokens and packing."""
