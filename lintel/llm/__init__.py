"""Operators that prepare a text corpus for language model training.

Nothing else in Lintel imports this package. A document table has an integer ``doc_id`` and a ``text`` column. Each
operator's docstring describes how it handles nulls, duplicate rows and extra columns.
"""
