"""Schemas, readers and persistent tables."""
