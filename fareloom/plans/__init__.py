"""Built-in queries. Each takes `(spark, data_dir)` and reads its input tables from `data_dir`.

The data directory is never modified. Queries that run a job use a new warehouse in the session's scratch directory.
"""
