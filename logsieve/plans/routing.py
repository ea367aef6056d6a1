"""Routing jobs as batch plans: rule fan-out, counts, reconciliation, backfill.

Operands come from lookup files and are read once when the job starts.  The
messages are scanned and parsed once; the fan-out emits one row per event
and matching rule, and copies of replayed records are dropped on
``(partition, offset, rule_id)`` after matching, so only matches shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.rules import matched_rule_ids, STRING, Rule, fan_out, flagship_rules, rule_fields
from logsieve.plans.events import candidate_events, event_frame
from logsieve.plans.lookups import AGE_ZIP, IP_FILE, RULES_FILE, kv_directory_value, kv_zip_value, properties_value
from logsieve.session import run_folder
from logsieve.sinks.tables import existing_table, overwrite_partitions, write_table
from logsieve.sources.records import (EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records,
                                      read_records, topic_records)

ROUTED_KEY = TOPIC_RECORD_ID + ["rule_id"]
ROUTED_COLUMNS = ["kafka_partition", "kafka_offset", "rule_id", "kafka_value"]
ROUTED_SCHEMA = "kafka_partition int, kafka_offset bigint, rule_id string, kafka_value string"


def status_ip_rules(spark: SparkSession, tables_dir: str, status: str = "404",
                    ip_path: str = IP_FILE) -> list[Rule]:
    """Status and ip rules; the ip operand comes from a properties file."""
    return flagship_rules(status, properties_value(spark, tables_dir, ip_path, "ip"), with_age=False)


def status_ip_age_rules(spark: SparkSession, tables_dir: str, status: str = "404",
                        ip_path: str = IP_FILE, age_zip: str | None = None) -> list[Rule]:
    """The flagship rules; the age operand comes from the lookup directory,
    or from the archive ``age_zip`` when one is given."""
    ip = properties_value(spark, tables_dir, ip_path, "ip")
    if age_zip is None:
        age = kv_directory_value(spark, tables_dir, "age")
    else:
        age = kv_zip_value(spark, tables_dir, age_zip, "age")
    return flagship_rules(status, ip, age)


def route(events_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per event and matching rule, copies of records dropped."""
    routed = fan_out(events_df, rules).select(*ROUTED_COLUMNS)
    return distinct_records(routed, ROUTED_KEY)


def routed_messages(spark: SparkSession, tables_dir: str, rules: Sequence[Rule],
                    topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events of ``topic`` routed by ``rules``, one row per event and matching rule."""
    return route(candidate_events(spark, tables_dir, rules, topic), rules)


def route_status_ip_age_batch(spark: SparkSession, tables_dir: str, status: str = "404",
                              ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC) -> DataFrame:
    """The flagship routing over the whole topic as one batch."""
    return routed_messages(spark, tables_dir, status_ip_age_rules(spark, tables_dir, status, ip_path),
                           topic)


def route_counts_per_partition(spark: SparkSession, tables_dir: str, status: str = "404",
                               ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Flagship rows per kafka partition and rule, to spot a producer partition
    sending most of the matches."""
    routed = route_status_ip_age_batch(spark, tables_dir, status, ip_path, topic)
    return routed.groupBy("kafka_partition", "rule_id").agg(F.count(F.lit(1)).alias("matches"))


def match_ip_lookup(spark: SparkSession, tables_dir: str, path: str = IP_FILE,
                    topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events whose ip is the JSON string stored under key ``ip`` in ``path``."""
    ip = properties_value(spark, tables_dir, path, "ip")
    rows = routed_messages(spark, tables_dir, [Rule("ip", "ip", STRING, ip)], topic)
    return rows.select(*TOPIC_RECORD_ID, "kafka_value")


DEFAULT_RULE_LIST = (("status", "STATUS", "string", "404"),
                     ("ip", "ip", "string", "192.0.2.1"),
                     ("age", "age", "text", "18"))


def route_rule_list(spark: SparkSession, tables_dir: str,
                    rules: Sequence[tuple[str, str, str, str | None]] = DEFAULT_RULE_LIST,
                    topic: str = EVENTS_TOPIC) -> DataFrame:
    """Route events with any ordered list of ``(rule_id, field, mode, operand)``."""
    return routed_messages(spark, tables_dir, [Rule(*r) for r in rules], topic)


def preview_lookup_change(spark: SparkSession, tables_dir: str, status: str = "404", ip_path: str = IP_FILE,
                          new_ip_path: str = RULES_FILE, new_age_zip: str = AGE_ZIP,
                          topic: str = EVENTS_TOPIC) -> DataFrame:
    """Routed rows that new lookup files would add (``gained``) or remove (``lost``).

    The flagship rules are compared with the same rules under an ip from
    ``new_ip_path`` and an age from the archive ``new_age_zip``, in one pass over
    the events.  A missing or unreadable lookup raises ``LookupUnavailable``;
    one without the key switches its rule off.  Nothing is written.
    """
    current = status_ip_age_rules(spark, tables_dir, status, ip_path)
    new = status_ip_age_rules(spark, tables_dir, status, new_ip_path, new_age_zip)
    changes = []
    for old_rule, new_rule in zip(current, new, strict=True):
        before, after = old_rule.matches(F.col("event")), new_rule.matches(F.col("event"))
        change = F.when(after, F.lit("gained")).otherwise(F.lit("lost"))
        changes.append(F.when(before != after, F.struct(F.lit(old_rule.rule_id).alias("rule_id"),
                                                        change.alias("change"))))
    rows = (candidate_events(spark, tables_dir, [*current, *new], topic)
            .select(*TOPIC_RECORD_ID, "kafka_value", F.explode(F.array_compact(F.array(*changes))).alias("c"))
            .select(*TOPIC_RECORD_ID, "c.rule_id", "c.change", "kafka_value"))
    return distinct_records(rows, ROUTED_KEY)


def _rule_flags(spark: SparkSession, tables_dir: str, rules: Sequence[Rule], topic: str) -> DataFrame:
    """Per distinct record: rejected flag and one match flag per rule."""
    recs = topic_records(read_records(spark, tables_dir), topic)
    frame = event_frame(recs, rule_fields(rules), extra=())
    ev = F.col("event")
    flags = [F.when(F.col("reject_reason").isNull(), r.matches(ev)).otherwise(F.lit(False))
             .alias(f"m_{r.rule_id}") for r in rules]
    rows = frame.select(*TOPIC_RECORD_ID, F.col("reject_reason").isNotNull().alias("rejected"), *flags)
    return distinct_records(rows, TOPIC_RECORD_ID)


def rule_match_counts(spark: SparkSession, tables_dir: str, status: str = "404",
                      ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Matches per flagship rule, and events matching at least one ('any')."""
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    flags = _rule_flags(spark, tables_dir, rules, topic)
    any_match = F.greatest(*[F.col(f"m_{r.rule_id}") for r in rules])
    totals = flags.agg(*[F.count_if(f"m_{r.rule_id}").alias(r.rule_id) for r in rules],
                       F.count_if(any_match).alias("any"))
    names = [r.rule_id for r in rules] + ["any"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule_id"), F.col(n).alias("matches")) for n in names])).alias("r")
    ).select("r.rule_id", "r.matches")


def reconcile_routing_counts(spark: SparkSession, tables_dir: str, status: str = "404",
                             ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC) -> DataFrame:
    """One row: records in, rejected, events, rows per rule, output rows, unmatched."""
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    flags = _rule_flags(spark, tables_dir, rules, topic)
    per_rule = {r.rule_id: F.count_if(f"m_{r.rule_id}") for r in rules}
    any_match = F.greatest(*[F.col(f"m_{r.rule_id}") for r in rules])
    out = flags.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("rejected").alias("rejected"),
        per_rule["status"].alias("status_rows"),
        per_rule["ip"].alias("ip_rows"),
        per_rule["age"].alias("age_rows"),
        F.count_if(~F.col("rejected") & ~any_match).alias("unmatched"))
    return out.select(
        "records", "rejected", (F.col("records") - F.col("rejected")).alias("events"),
        "status_rows", "ip_rows", "age_rows",
        (F.col("status_rows") + F.col("ip_rows") + F.col("age_rows")).alias("output_rows"),
        "unmatched")


# ------------------------------------------------------------------ backfill

OFFSET_BLOCK = 1_000_000


def backfill_routed_messages(spark: SparkSession, tables_dir: str, from_offset: int = 0,
                             to_offset: int | None = None, target: str | None = None,
                             quarantine: str | None = None, status: str = "404",
                             ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Re-route ``from_offset <= offset < to_offset`` and merge it into ``target``.

    The target is partitioned by ``kafka_partition`` and an offset block.  Only
    blocks overlapping the range are rewritten: their rows outside the range
    are kept, rows inside it are replaced by the fresh result, so rerunning
    the backfill leaves the same table.  Non-object records of the range are
    written to ``quarantine``.  Returns the target's rows.
    """
    target = target or run_folder(spark, "routed_backfill")
    quarantine = quarantine or run_folder(spark, "routed_backfill_quarantine")
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)

    def in_range(df: DataFrame) -> Column:
        cond = df["kafka_offset"] >= F.lit(from_offset)
        return cond if to_offset is None else cond & (df["kafka_offset"] < F.lit(to_offset))

    recs = topic_records(read_records(spark, tables_dir), topic)
    # The matches and rejects of the range feed the quarantine and the routed rows: keep it
    # between the two writes instead of parsing twice.
    frame = event_frame(recs.where(in_range(recs)), rule_fields(rules), extra=())
    matching = F.size(F.array_compact(matched_rule_ids(F.col("event"), rules))) > 0
    frame = frame.where(F.col("reject_reason").isNotNull() | matching).persist()
    try:
        rejects = distinct_records(frame.where(F.col("reject_reason").isNotNull())
                                   .select(*TOPIC_RECORD_ID, "reject_reason", "kafka_value"),
                                   TOPIC_RECORD_ID)
        write_table(rejects, quarantine, mode="overwrite")

        block = F.floor(F.col("kafka_offset") / F.lit(OFFSET_BLOCK)).cast("long").alias("offset_block")
        fresh = route(frame.where(F.col("reject_reason").isNull()), rules).select("*", block)
        parts = ["kafka_partition", "offset_block"]
        current = existing_table(spark, target, fresh.schema)
        if current is None:
            overwrite_partitions(fresh, target, parts)
        else:
            # Blocks the range can touch, in every kafka partition.
            last = (to_offset - 1) if to_offset is not None else 2**62
            touched = F.col("offset_block").between(from_offset // OFFSET_BLOCK, last // OFFSET_BLOCK)
            kept = (current.where(touched & ~in_range(current))
                    .select(*ROUTED_COLUMNS, "offset_block"))
            merged = kept.unionByName(fresh).checkpoint(eager=True)
            # Touched partitions left with no row cannot be replaced by a
            # dynamic overwrite; empty them one by one (one row per kafka
            # partition and block, so the list is small).
            emptied = (current.where(touched).select(*parts).distinct()
                       .join(merged.select(*parts).distinct(), parts, "left_anti").collect())
            overwrite_partitions(merged, target, parts)
            for p in emptied:
                (spark.createDataFrame([], current.select(*ROUTED_COLUMNS).schema)
                 .write.mode("overwrite")
                 .parquet(f"{target}/kafka_partition={p[0]}/offset_block={p[1]}"))
    finally:
        frame.unpersist()
    return spark.read.schema(fresh.schema).parquet(target).select(*ROUTED_COLUMNS)
