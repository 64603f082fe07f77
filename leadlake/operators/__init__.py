"""Reusable DataFrame operators, free of business names."""
