"""Prepare a text corpus for language model training: filter, deduplicate, search, tokenize and pack.

Nothing else in the library depends on this package.
"""
