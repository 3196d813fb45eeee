"""Readers for the service's tables, with declared schemas."""
