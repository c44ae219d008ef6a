"""Idempotent writers for Parquet tables and named files in the object store."""
