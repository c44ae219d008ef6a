"""Data splitting and model fitting, tuning and evaluation."""
