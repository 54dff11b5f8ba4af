"""Incremental jobs over raw provider responses as they land."""
