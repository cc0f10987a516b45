"""Corpus preparation for language model training: archives, filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames and read only their documented columns, so extra columns never
collide with internal ones. Nothing else in the library depends on this package.
"""
