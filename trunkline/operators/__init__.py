"""Reusable DataFrame transformations for loads and reports."""
