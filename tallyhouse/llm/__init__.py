"""Preparing text corpora for language-model training: scoring, filtering, deduplicating, encoding.

The rest of the library does not depend on this package.
"""
