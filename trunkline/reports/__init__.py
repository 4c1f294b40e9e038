"""Routing, capacity and traffic reports over call records and the fact table."""
