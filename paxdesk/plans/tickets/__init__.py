"""Ticket store operations and reports."""
