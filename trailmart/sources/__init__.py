"""Readers for input data, and writers for intermediate, persistent and published tables."""
