"""Helpers that build Column expressions without triggering Spark jobs."""
