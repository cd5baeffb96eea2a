"""Operators that take DataFrames and return a DataFrame or a small set of fitted statistics."""
