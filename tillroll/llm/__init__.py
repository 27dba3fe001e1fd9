"""Operators for preparing text corpora: tokens, packing, near duplicates, filters and language-model scores."""
