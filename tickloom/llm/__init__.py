"""Preparing text corpora for language-model training: tokens, packing, near duplicates, filters, search."""
