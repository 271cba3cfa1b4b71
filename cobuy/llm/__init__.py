"""Operators that prepare text and vectors for training language models.

Nothing else in the library depends on this package. ``README.md`` in this folder lists the
operators.
"""
