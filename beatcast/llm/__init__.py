"""Corpus preparation for language model training: scoring, filtering, deduplication and mixing.

Nothing else in the library depends on this package.
"""
