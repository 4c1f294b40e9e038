"""Column expressions for call records, using Spark's built-in functions."""
