"""End-to-end jobs over a folder of network tables."""
