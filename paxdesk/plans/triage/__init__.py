"""Clause splitting, sentiment scoring, department routing and prioritization."""
