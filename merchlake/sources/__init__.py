"""Declared raw tables, readers and the table and view sinks."""
