"""Scans of the stored tables, the raw poll feeds and the public airport list, and the writers that keep the stored tables current."""
