"""Access control and dashboard views for the client portal."""
