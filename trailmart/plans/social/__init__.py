"""Social graph analytics: subscriptions, contacts, user proximity and friend recommendations."""
