"""Relational steps of the trade panel, each a DataFrame -> DataFrame function."""
