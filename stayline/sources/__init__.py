"""Readers for the input tables, the object store, member CSV files, report documents and access rules."""
