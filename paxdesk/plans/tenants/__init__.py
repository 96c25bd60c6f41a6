"""Tenants and account-level access control."""
