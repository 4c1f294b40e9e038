"""Models trained on the fact table."""
