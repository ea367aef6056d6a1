"""Routing events that were rejected for a slight damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.json_members import with_event
from logsieve.functions.repairs import repaired
from logsieve.operators.quarantine import NOT_JSON_OBJECT
from logsieve.operators.rules import fan_out, rule_fields
from logsieve.plans.events import event_frame
from logsieve.plans.lookups import IP_FILE
from logsieve.plans.routing import OFFSET_BLOCK, ROUTED_COLUMNS, ROUTED_KEY, status_ip_age_rules
from logsieve.session import run_folder
from logsieve.sinks.tables import saved, upsert_by_key, write_table
from logsieve.sources.records import EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records, read_records, topic_records


def reroute_repaired_events(spark: SparkSession, tables_dir: str, target: str | None = None,
                            quarantine: str | None = None, status: str = "404", ip_path: str = IP_FILE,
                            topic: str = EVENTS_TOPIC) -> DataFrame:
    """Repair rejected events and route them by the status, ip and age rules.

    Text after the event is dropped, else a missing closing brace is added, else
    single quotes become double ones.  The matches go into the routed table
    ``target`` (laid out as the backfill's) with their original text; a rerun
    replaces them.  Records that no repair mends are written to ``quarantine``.
    Returns the matches with the name of their ``repair``.
    """
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    rejects = (event_frame(topic_records(read_records(spark, tables_dir), topic), [], extra=(), keep_value=True)
               .where(F.col("reject_reason").isNotNull())
               .select(*TOPIC_RECORD_ID, "value", "kafka_value", "reject_reason"))
    damaged = F.when(F.col("reject_reason") == NOT_JSON_OBJECT, F.col("kafka_value"))
    tried = saved(distinct_records(rejects, TOPIC_RECORD_ID).withColumn("fixed", repaired(damaged)), "repaired_events")
    mended = F.col("fixed.repair").isNotNull()
    write_table(tried.where(~mended).select(*TOPIC_RECORD_ID, "reject_reason", "kafka_value", "value"),
                quarantine or run_folder(spark, "unrepaired_events"), "overwrite")

    events = with_event(tried.where(mended), "fixed.text", rule_fields(rules))
    matches = saved(fan_out(events, rules).select(*ROUTED_COLUMNS, F.col("fixed.repair").alias("repair")), "repaired_matches")
    block = F.floor(F.col("kafka_offset") / OFFSET_BLOCK).cast("long").alias("offset_block")
    upsert_by_key(spark, matches.select(*ROUTED_COLUMNS, block), target or run_folder(spark, "routed_repaired"),
                  ROUTED_KEY, ["kafka_partition", "offset_block"])
    return matches.select(*ROUTED_KEY, "repair", "kafka_value")
