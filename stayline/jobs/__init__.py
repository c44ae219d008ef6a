"""Batch jobs that write tables or files. Each takes DataFrames and an output directory, and is safe to rerun."""
