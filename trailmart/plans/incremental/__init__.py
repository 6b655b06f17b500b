"""Persisted tables updated incrementally from daily loads and gazetteer changes, without a full rebuild."""
