"""Jobs that connect events with the access requests around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.stamps import floor_div
from logsieve.operators.access import entries
from logsieve.operators.latest import with_latest
from logsieve.operators.rules import STRING, Rule, trimmed
from logsieve.plans.events import candidate_events
from logsieve.sources.records import (ACCESS_TOPIC, EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records,
                                      message_text, read_records, topic_records)


def trace_404_to_last_request(spark: SparkSession, tables_dir: str, status: str = "404",
                              topic: str = EVENTS_TOPIC, access_topic: str = ACCESS_TOPIC) -> DataFrame:
    """For each event with STATUS ``status``, the request its client made last before it.

    A client is a message key.  Events without a key or an earlier request keep
    a row with nulls.
    """
    rule = Rule("status", "STATUS", STRING, trimmed(status))
    failed = distinct_records(
        candidate_events(spark, tables_dir, [rule], topic, extra=("key", "kafka_ts"))
        .where(rule.matches(F.col("event"))).select(*TOPIC_RECORD_ID, "key", "kafka_ts"), TOPIC_RECORD_ID)
    keyed = topic_records(read_records(spark, tables_dir), access_topic).where(F.col("key").isNotNull())
    lines = keyed.select(*TOPIC_RECORD_ID, "key", "kafka_ts", message_text().alias("text"))
    # Copies of a request are equal, so the latest one is the same with or without them.
    requests = entries(lines).select("key", "kafka_ts", *TOPIC_RECORD_ID, "api", "user_name")
    found = with_latest(failed, requests, "key", "kafka_ts", TOPIC_RECORD_ID)
    gap = F.unix_micros("kafka_ts") - F.unix_micros("latest.kafka_ts")
    return found.select(*TOPIC_RECORD_ID, F.col("latest.kafka_partition").alias("request_partition"),
                        F.col("latest.kafka_offset").alias("request_offset"), "latest.api", "latest.user_name",
                        floor_div(gap, 1000).alias("gap_ms"))
