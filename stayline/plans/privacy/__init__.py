"""Data retention and client privacy rights."""
