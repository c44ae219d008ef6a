"""Churn score explanations: feature contributions and drivers."""
