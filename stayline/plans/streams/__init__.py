"""Streaming jobs that process the files available in a data folder."""
