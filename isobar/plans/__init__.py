"""Composite models and whole jobs built from the operators."""
