"""Structured Streaming jobs.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. State is stored on disk in RocksDB,
and every sink is idempotent, so replaying a micro-batch creates no duplicates.
"""
