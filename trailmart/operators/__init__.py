"""Reusable operators independent of any data mart: spatial joins, ordered scans, set overlap and graph algorithms.

All operators assume the data may be skewed, with a single key accounting for a large share of the rows.
"""
