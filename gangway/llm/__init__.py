"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, each operator
returns one row per input row, including duplicates; passes other columns through, overwriting any that share a name
with its output columns; treats null text as empty; and returns an empty result for empty input.
"""
