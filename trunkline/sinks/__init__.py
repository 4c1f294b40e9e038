"""Data sinks: the fact table, databases, archives and drill-down tables."""
