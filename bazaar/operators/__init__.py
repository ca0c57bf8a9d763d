"""Queries over the marketplace tables, one module per subject."""
