"""Schema-validated readers and storage for tables, runs and models."""
