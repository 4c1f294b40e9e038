"""Data quality checks for the feed, records and dimensions."""
