"""DataFrame transformations that process all clients at once and write no output."""
