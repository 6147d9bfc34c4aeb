"""Readers and writers: CSV exports given as text lines, headed CSV folders
and JSON scoring requests."""
