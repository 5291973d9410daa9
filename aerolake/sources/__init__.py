"""Readers of the raw answer feeds, the registry and the polling runs."""
