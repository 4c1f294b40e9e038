"""Call detail record loading and routing analytics on Apache Spark."""

__version__ = "0.1.0"
