"""Passenger-feedback analytics on Apache Spark: review ETL, triage, tickets, KPIs and sentiment models."""

__version__ = "0.1.0"
