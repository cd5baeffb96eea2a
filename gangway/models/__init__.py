"""Classifier training, comparison, persistence and inference."""
