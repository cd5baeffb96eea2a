"""Passenger survival analytics on Apache Spark: ingest, explore, train, evaluate and score."""

__version__ = "0.1.0"
