"""Data sources: topics, delimited text and warehouse tables."""
