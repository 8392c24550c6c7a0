"""Readers for landed tables, feed pages, census answers and weather files."""
