"""Readers and writers for tables, delimited text, record files and versioned stores."""
