"""Operators that prepare a text corpus for training language models.

A *document* is a row with ``doc_id`` and ``text``. Operators that add columns overwrite existing
columns of the same name and preserve all others. Nothing else in Backboard depends on this package.
"""
