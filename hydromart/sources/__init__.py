"""Readers for snapshot tables, whole log files and file listings."""
