"""Column expressions for geometry, time and events."""
