"""Contact graph analytics: components, communities, influence and reach."""
