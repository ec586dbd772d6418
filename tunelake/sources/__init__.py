"""Readers and writers for the landed tables and files."""
