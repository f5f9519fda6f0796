"""Readers for tables, text files, broker records, growing files and literal rows."""

from eventloom.sources.tables import read_table

__all__ = ["read_table"]
