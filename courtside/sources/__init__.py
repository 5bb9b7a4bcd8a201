"""Readers for the input tables and the file store."""
