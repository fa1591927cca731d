"""Input feeds, output tables and storage utilities."""
