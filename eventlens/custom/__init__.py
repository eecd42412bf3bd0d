"""Operators that run user-defined Python logic on rows grouped and sorted by Spark."""
