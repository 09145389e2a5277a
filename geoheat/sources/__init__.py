"""Readers and writers for trip lines, rectangle lines and results."""
