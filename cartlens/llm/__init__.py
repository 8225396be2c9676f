"""Prepare text corpora for language model training. See this package's README.md for an overview.

Nothing else in the library depends on this package.
"""
