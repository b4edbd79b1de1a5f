"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators that score or flag documents preserve all
input rows and columns and append their own columns, overwriting any input column with the same name.
"""
