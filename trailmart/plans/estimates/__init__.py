"""Estimates from sketches and samples, for metrics that are too expensive to compute exactly."""
