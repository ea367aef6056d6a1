"""Jobs over JSON events: member profiles, single-rule filters, reports.

``event_frame`` is the common start: one row per delivery of the topic with
the message text, the parsed event (only the members the job reads) and
the reason a non-event is rejected.  The parser runs once per message; all
rules and reports read its output with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.json_members import (all_members, member_text, member_type,
                                             string_member, with_event)
from logsieve.functions.stamps import floor_div, utc_day, utc_hour_start, utc_text_instant
from logsieve.operators.quarantine import reject_reason
from logsieve.operators.rules import STRING, TEXT, Rule, rule_fields, trimmed
from logsieve.sources.records import (EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records,
                                      message_text, read_records, topic_records)

JSON_MEMBERS = ("STATUS", "ip", "age")


def event_frame(records: DataFrame, names: Sequence[str] | None,
                extra: Sequence[str] = ("kafka_ts",), keep_value: bool = False) -> DataFrame:
    """Deliveries with ``kafka_value`` (text), ``event`` and ``reject_reason``.

    ``keep_value`` keeps the raw bytes too, for quarantine tables.
    """
    text = message_text()
    base = records.select(*TOPIC_RECORD_ID, *extra, "value", text.alias("kafka_value"))
    parsed = with_event(base, "kafka_value", names)
    reason = reject_reason(F.col("value"), F.col("kafka_value"), is_json_topic=True,
                           is_object=F.col("event.is_object"))
    out = parsed.withColumn("reject_reason", reason)
    return out if keep_value else out.drop("value")


def events(spark: SparkSession, tables_dir: str, names: Sequence[str] | None,
           topic: str = EVENTS_TOPIC, extra: Sequence[str] = ("kafka_ts",)) -> DataFrame:
    """Accepted events of ``topic`` (all deliveries; copies not yet dropped)."""
    frame = event_frame(topic_records(read_records(spark, tables_dir), topic), names, extra)
    return frame.where(F.col("reject_reason").isNull())


def extract_json_fields(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """JSON type and text of each event's STATUS, ip and age members."""
    ev = F.col("event")
    out = events(spark, tables_dir, JSON_MEMBERS, topic, extra=()).select(
        *TOPIC_RECORD_ID,
        member_type(ev, "STATUS").alias("status_type"), member_text(ev, "STATUS").alias("status_text"),
        member_type(ev, "ip").alias("ip_type"), member_text(ev, "ip").alias("ip_text"),
        member_type(ev, "age").alias("age_type"), member_text(ev, "age").alias("age_text"))
    return distinct_records(out, TOPIC_RECORD_ID)


def candidate_events(spark: SparkSession, tables_dir: str, rules: Sequence[Rule], topic: str = EVENTS_TOPIC,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Accepted events that can match one of ``rules``; the others are never parsed."""
    records = topic_records(read_records(spark, tables_dir), topic)
    text = F.col("value").cast("string")  # not validated yet: the search compares bytes
    possible = reduce(or_, [r.may_match(text) for r in rules], F.lit(False))
    frame = event_frame(records.where(possible), rule_fields(rules), extra)
    return frame.where(F.col("reject_reason").isNull())


def filter_by_rule(spark: SparkSession, tables_dir: str, rule: Rule, topic: str) -> DataFrame:
    """Events matching one rule: partition, offset and the original text."""
    hits = (candidate_events(spark, tables_dir, [rule], topic)
            .where(rule.matches(F.col("event")))
            .select(*TOPIC_RECORD_ID, "kafka_value"))
    return distinct_records(hits, TOPIC_RECORD_ID)


def filter_status_string(spark: SparkSession, tables_dir: str, operand: str = "404",
                         topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events whose top-level STATUS is the JSON string ``operand``."""
    return filter_by_rule(spark, tables_dir, Rule("status", "STATUS", STRING, trimmed(operand)), topic)


def filter_age_text(spark: SparkSession, tables_dir: str, operand: str = "18",
                    topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events whose age, turned into text, equals ``operand``."""
    return filter_by_rule(spark, tables_dir, Rule("age", "age", TEXT, operand), topic)


def status_counts_per_day(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events per UTC arrival day and STATUS string; '(missing)' / '(other)' apart."""
    ev = F.col("event")
    status = (F.when(member_type(ev, "STATUS").isNull(), F.lit("(missing)"))
              .when(member_type(ev, "STATUS") == "string", member_text(ev, "STATUS"))
              .otherwise(F.lit("(other)")))
    rows = events(spark, tables_dir, ["STATUS"], topic).select(
        *TOPIC_RECORD_ID, utc_day(F.col("kafka_ts")).alias("day"), status.alias("status"))
    return distinct_records(rows, TOPIC_RECORD_ID).groupBy("day", "status") \
        .agg(F.count(F.lit(1)).alias("events"))


def ip_activity(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Per client ip: events, 404 events, first and last record time."""
    ev = F.col("event")
    rows = (events(spark, tables_dir, ["STATUS", "ip"], topic)
            .select(*TOPIC_RECORD_ID, "kafka_ts", string_member(ev, "ip").alias("ip"),
                    (F.coalesce(string_member(ev, "STATUS") == "404", F.lit(False))).alias("nf"))
            .where(F.col("ip").isNotNull()))
    return distinct_records(rows, TOPIC_RECORD_ID).groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("nf").alias("not_found"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"))


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a mergeable HLL sketch.

    The sketch keeps exact hash lists while a group is small and switches to
    2^lg_k registers (about 0.8 % standard error at 14) when it grows, so
    small and large groups both stay within a few percent.  The sketch skips
    empty strings: give values a constant prefix where they count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC,
                                lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct ip strings per UTC day.

    Replayed copies repeat an ip and so never change a distinct count: no
    de-duplication shuffle is needed, only the per-task sketches are merged.
    """
    ev = F.col("event")
    rows = events(spark, tables_dir, ["ip"], topic).select(
        utc_day(F.col("kafka_ts")).alias("day"), string_member(ev, "ip").alias("ip"))
    return (rows.where(F.col("ip").isNotNull()).groupBy("day")
            .agg(approx_distinct(F.concat(F.lit("="), "ip"), lg_k).alias("est_ips")))


def json_field_type_counts(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events per top-level member name and JSON type (last repeated value)."""
    members = distinct_records(events(spark, tables_dir, None, topic, extra=()).select(
        *TOPIC_RECORD_ID, all_members(F.col("event")).alias("members")), TOPIC_RECORD_ID)
    return (members.select(F.explode("members").alias("m"))
            .select(F.col("m.name").alias("field"), F.col("m.type").alias("json_type"))
            .groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("events")))


def error_status(event: Column) -> Column:
    """Whether the event's STATUS is a string with a 4xx or 5xx code; never null."""
    return F.coalesce(string_member(event, "STATUS").rlike(r"\A[45][0-9]{2}\z"), F.lit(False))


def error_rate_per_hour(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Share of events per UTC hour whose STATUS string is a 4xx or 5xx code."""
    rows = events(spark, tables_dir, ["STATUS"], topic).select(
        *TOPIC_RECORD_ID, utc_hour_start(F.col("kafka_ts")).alias("hour_start"),
        error_status(F.col("event")).alias("is_error"))
    return (distinct_records(rows, TOPIC_RECORD_ID).groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_error").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


# Epoch milliseconds that Spark timestamps can hold (years 0001..9999).
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999


def event_instant(event_col: str = "event") -> Column:
    """The event's own ``ts``: UTC 'yyyy-MM-dd HH:mm:ss' text or epoch ms integer."""
    ev = F.col(event_col)
    kind, text = member_type(ev, "ts"), member_text(ev, "ts")
    ms = F.when((kind == "number") & text.rlike(r"^-?(0|[1-9][0-9]*)$"), text.try_cast("long"))
    ms = F.when(ms.between(_MIN_MS, _MAX_MS), ms)
    return (F.when(kind == "string", utc_text_instant(text))
            .when(ms.isNotNull(), F.timestamp_millis(ms)))


def parse_event_time(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Each event's own time and how far the record time lags it (ms, floored)."""
    rows = events(spark, tables_dir, ["ts"], topic).select(
        *TOPIC_RECORD_ID, event_instant().alias("event_ts"), "kafka_ts")
    lag = floor_div(F.unix_micros("kafka_ts") - F.unix_micros("event_ts"), 1000)
    return distinct_records(rows.withColumn("lag_ms", lag), TOPIC_RECORD_ID)


def late_event_report(spark: SparkSession, tables_dir: str, threshold_ms: int = 3_600_000,
                      topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events whose record arrived more than ``threshold_ms`` after the event time."""
    return (parse_event_time(spark, tables_dir, topic)
            .where(F.col("lag_ms") > F.lit(threshold_ms))
            .withColumn("late_hours", floor_div(F.col("lag_ms"), 3_600_000)))


def event_lag_quantiles_per_hour(spark: SparkSession, tables_dir: str, accuracy: int = 10_000,
                                 topic: str = EVENTS_TOPIC) -> DataFrame:
    """How late events reach the log, per UTC hour of arrival.

    ``events`` with a readable event time, approximate p50 / p95 / p99 of
    their lag in milliseconds (rank error at most 1/``accuracy`` of the
    hour's events) and the exact largest lag.
    """
    lags = parse_event_time(spark, tables_dir, topic).where(F.col("lag_ms").isNotNull())
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy(utc_hour_start(F.col("kafka_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms"))
            .select("hour_start", "events", F.col("q")[0].alias("p50_lag_ms"),
                    F.col("q")[1].alias("p95_lag_ms"), F.col("q")[2].alias("p99_lag_ms"),
                    "max_lag_ms"))
