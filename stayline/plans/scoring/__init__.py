"""Batch scoring with stored models, plus watchlists and revenue metrics."""
