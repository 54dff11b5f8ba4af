"""Composite jobs that chain the operators into the trade-panel run."""
