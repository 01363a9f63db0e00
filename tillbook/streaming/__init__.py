"""Structured Streaming jobs that incrementally update tables as files and batches arrive.

Batches can arrive weeks late, out of order and more than once, and no row may be dropped, so a watermark
could never evict state. These jobs therefore keep their state in partitioned Parquet tables, and each
micro-batch reads and rewrites only the affected partitions. Every write is tagged with its micro-batch
id, so replay after a restart is idempotent. The final tables do not depend on micro-batch boundaries
or processing order.
"""
