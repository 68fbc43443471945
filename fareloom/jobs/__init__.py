"""Batch jobs. Each takes DataFrames as input, publishes tables, and is safe to rerun after an interruption."""
