"""Readers and writers for input tables, databases, CSV files and stored results."""
