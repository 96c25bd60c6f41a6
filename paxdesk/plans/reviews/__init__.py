"""Ingestion and cleaning of annotated reviews."""
