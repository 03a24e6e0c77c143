"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive months late and must still be processed, so no job uses a watermark. State is stored by key in
Spark's state store, or in a table partitioned by day. Each micro-batch touches only its own keys and partitions.

Each ``start_*`` function monitors an inbox and returns its ``StreamingQuery``. Each ``stream_*`` function
backfills the same job from an existing raw table and returns the result.
"""
