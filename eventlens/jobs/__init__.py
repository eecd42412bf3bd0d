"""End-to-end jobs. Each takes input DataFrames and writes to output directories."""
