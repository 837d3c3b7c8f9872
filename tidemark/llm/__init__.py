"""Operators that turn a raw corpus into training data for language models.

Most take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only the columns they
need, so extra columns may have any name, and the filter operators pass them through unchanged. Nothing
else in the library imports this subpackage.
"""
