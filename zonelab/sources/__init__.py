"""Readers and writers for declared inputs, source files, tables, documents and CSV."""
