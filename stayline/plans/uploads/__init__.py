"""Queries for uploaded member files and the upload log."""
