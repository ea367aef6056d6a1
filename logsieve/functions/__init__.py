"""Column functions: text, JSON members, stamps and the legacy cipher."""
