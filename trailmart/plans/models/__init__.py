"""Machine learning models. Those with a cutoff train only on events before it and hold out the rest for testing."""
