"""Staging views, marts and reports composed from the operators."""
