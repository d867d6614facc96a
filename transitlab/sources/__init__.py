"""Readers and writers for network tables, keyed documents and uploads."""
