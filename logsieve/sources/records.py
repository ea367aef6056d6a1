"""The message log: Kafka records as delivered.

``kafka_records`` has one row per *delivery*.  A record is identified by
``(topic, kafka_partition, kafka_offset)``; a replayed delivery is an exact
copy of it.  Jobs therefore derive the few columns they need first and drop
the copies on the record id last, so the de-duplication shuffle carries
narrow rows rather than whole messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.text import utf8_text
from logsieve.sources.tables import read_table

RECORDS = "kafka_records"
RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]
TOPIC_RECORD_ID = ["kafka_partition", "kafka_offset"]

ACCESS_TOPIC = "access_log"
EVENTS_TOPIC = "api_events"


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message-log table (one row per delivery)."""
    return read_table(spark, tables_dir, RECORDS)


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Deliveries of one topic; the predicate is pushed into the scan."""
    return records.where(F.col("topic") == F.lit(topic))


def message_text(value: str | Column = "value") -> Column:
    """Record value as UTF-8 text; null when null or not valid UTF-8."""
    c = F.col(value) if isinstance(value, str) else value
    return utf8_text(c)


def _groupable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _groupable(dt.elementType)
    return True


def distinct_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop replayed deliveries: one row per record id (or ``keys``).

    A replayed delivery is an exact copy of its record, so every column
    derived from it is equal too, and ``distinct`` over the derived columns
    keeps one row per record id.  It runs as a hash aggregate (partial on
    every task, no sort), where ``dropDuplicates`` needs ``first`` buffers
    and sorts both sides of the shuffle.  Frames holding maps, which cannot
    be grouped, fall back to ``dropDuplicates`` on the keys.
    """
    keys = keys or RECORD_ID
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(keys)
