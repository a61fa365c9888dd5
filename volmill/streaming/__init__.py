"""Structured Streaming jobs that incrementally update result tables as files arrive.

Both feeds deliver data months late, and none of it may be dropped, so watermarks cannot be used to evict state.
Unbounded state is therefore kept in tables partitioned by day, and each batch reads and writes only the
affected partitions. Spark's state store is used where the state is one row per underlying.

Every job's writes are idempotent by batch id, so replaying a batch after a failure does not change the result.
"""
