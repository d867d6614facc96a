"""Incremental jobs over arriving upload files."""
