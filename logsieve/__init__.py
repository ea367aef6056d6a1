"""logsieve: filter, route and archive log messages with Spark.

Messages arrive as Kafka records (or files laid down in the same shape).
The library turns them into DataFrames, tests their JSON members against
routing rules and lookup files, sets invalid records aside with a reason,
and writes matches unchanged to tables.  Batch and streaming jobs share the
same column expressions, so a rule behaves identically in both.
"""

__all__ = ["session"]
