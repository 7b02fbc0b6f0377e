"""Structured Streaming jobs.

Corrections can arrive weeks late and must not be dropped, so no watermark could safely evict state
from a state store. State is kept in date-partitioned tables instead, and each micro-batch rewrites
only the affected partitions. Every batch function is idempotent, which gives exactly-once results
on top of Spark's at-least-once ``foreachBatch``.
"""
