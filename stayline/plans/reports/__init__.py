"""Historical analysis of stored reports."""
