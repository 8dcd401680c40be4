"""Readers for the raw exports and table storage utilities."""
