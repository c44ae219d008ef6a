"""Calibration and drift monitoring for stored models."""
