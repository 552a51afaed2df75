"""Readers: text, delimited text, JSON lines, catalog, JDBC and snapshots."""
