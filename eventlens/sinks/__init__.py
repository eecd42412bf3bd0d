"""Data sinks: append-only logs, versioned tables, catalog tables and external services."""
