"""Readers and writers for passenger tables, CSV text, stored splits and reports."""
