"""Readers and writers for fleet tables, CSV files and broker messages."""
