"""What the messages that no parser reads look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.access import tokens, usage
from logsieve.operators.templates import with_template
from logsieve.plans.events import event_frame
from logsieve.sources.records import (ACCESS_TOPIC, EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records, message_text,
                                      read_records, topic_records)


def unreadable_message_templates(spark: SparkSession, tables_dir: str, one_in: int = 50, events_topic: str = EVENTS_TOPIC,
                                 access_topic: str = ACCESS_TOPIC) -> DataFrame:
    """Texts that are neither an event nor a usable access line, counted by topic and template.

    ``first_seen`` and ``last_seen`` tell since when a format comes in.  Null and
    undecodable values have no text and are left out.
    """
    records = read_records(spark, tables_dir)
    columns = [*TOPIC_RECORD_ID, "kafka_ts", "text"]
    broken = (event_frame(topic_records(records, events_topic), []).where(F.col("reject_reason").isNotNull())
              .withColumnRenamed("kafka_value", "text").select(F.lit(events_topic).alias("topic"), *columns))
    lines = (topic_records(records, access_topic).select(*TOPIC_RECORD_ID, "kafka_ts", message_text().alias("text"))
             .where(usage(tokens(F.col("text"))).isNull()).select(F.lit(access_topic).alias("topic"), *columns))
    rejected = distinct_records(broken.union(lines).where(F.col("text").isNotNull())).checkpoint()
    return with_template(rejected, "topic", one_in=one_in).groupBy("topic", "template").agg(
        F.count("*").alias("records"), F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen"))
