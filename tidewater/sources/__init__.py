"""Readers: the stored tables, the raw line feed and topic logs."""
