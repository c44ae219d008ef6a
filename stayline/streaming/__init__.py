"""Structured Streaming jobs.

Each job stores its tables and Spark checkpoint under one directory. A replayed micro-batch overwrites
its own output or upserts the same rows, so a restart neither loses nor duplicates rows.
"""
