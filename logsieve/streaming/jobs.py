"""Streaming jobs over the message log.

Every job drops replayed deliveries with streaming de-duplication on the
record id (the state store keeps the ids seen, across micro-batches and
restarts), then applies the same column logic as the batch jobs.

Outputs are written in one of three ways:

* the file sink (``append`` mode): exactly once through its own commit log,
  readers never see files of a failed batch;
* ``foreachBatch`` into ``batch_id=N`` folders: a replayed batch overwrites
  its own output, so nothing is written twice;
* aggregations in ``update`` mode write the rows that changed into
  ``batch_id=N`` folders, and ``read_latest`` keeps the newest row per key
  (an upsert resolved when reading).

``start_*`` functions return the running query for a given trigger; the
job functions taking ``(spark, tables_dir)`` drain the available records
and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.functions.json_members import string_member
from logsieve.functions.stamps import DEFAULT_ZONE
from logsieve.operators.access import stamp_columns
from logsieve.operators.rules import STRING, Rule, matched_rule_ids, rule_fields, trimmed
from logsieve.plans.access import entries_of
from logsieve.plans.events import approx_distinct, event_frame, event_instant
from logsieve.plans.lookups import AGE_ZIP, IP_FILE
from logsieve.plans.records import hourly_volume
from logsieve.plans.routing import (ROUTED_COLUMNS, ROUTED_SCHEMA, status_ip_age_rules,
                                    status_ip_rules)
from logsieve.sinks.committed import FORMAT, CommittedParquet, read_committed
from logsieve.sinks.tables import append_jdbc, existing_table, read_batches, write_batch
from logsieve.sources.records import (ACCESS_TOPIC, EVENTS_TOPIC, RECORD_ID, TOPIC_RECORD_ID,
                                      message_text)
from logsieve.sources.stream import table_stream
from logsieve.streaming.seen import first_deliveries
from logsieve.streaming.runner import DRAIN, JobFolders, every, job_folders, wait

QUARANTINE_SCHEMA = ("kafka_partition int, kafka_offset bigint, reject_reason string, "
                     "kafka_value string, value binary")


def distinct_stream(records: DataFrame, topic: str | None, max_delay: str | None = None) -> DataFrame:
    """Records of ``topic`` (all topics when None), each record id once.

    By default the ids seen are kept as bitmaps (see ``seen``), about a bit for
    each record, so a copy is dropped however late it comes and no late original
    is lost.  A service whose records are never later than ``max_delay`` (e.g.
    ``"6 hours"``) can forget old ids: copies share their record time, so ids go
    once the watermark passes them, and records later than ``max_delay`` are dropped.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    if max_delay is None:
        return first_deliveries(records)
    return records.withWatermark("kafka_ts", max_delay).dropDuplicatesWithinWatermark(RECORD_ID)


def drop_copies(rows: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Rows derived from one topic's records, each record once.

    Copies of a record are equal, so they can be dropped after parsing and
    filtering: only ids of rows that are left enter the state, and no raw
    message is shuffled.  ``max_delay`` works as in ``distinct_stream``.
    """
    if max_delay is None:
        return rows.dropDuplicates(TOPIC_RECORD_ID)
    return rows.withWatermark("kafka_ts", max_delay).dropDuplicatesWithinWatermark(TOPIC_RECORD_ID)


def _topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def _snapshot_root(path: str) -> str:
    # A leading underscore keeps the snapshots out of reads of ``path``.
    return f"{path}/_snapshots"


def _latest_snapshot(spark: SparkSession, path: str, schema: str):
    """(batch id, rows) of the newest snapshot, or (None, None)."""
    snaps = existing_table(spark, _snapshot_root(path), schema + ", upto bigint")
    upto = None if snaps is None else snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Newest row per key of an update stream's output.

    Rows come from the newest snapshot (see ``snapshot_latest``) and the
    ``batch_id=N`` folders written after it.
    """
    rows = existing_table(spark, path, schema + ", batch_id bigint")
    if rows is None:
        rows = spark.createDataFrame([], schema + ", batch_id bigint")
    upto, snapshot = _latest_snapshot(spark, path, schema)
    if upto is not None:
        rows = (rows.where(F.col("batch_id") > F.lit(upto))
                .unionByName(snapshot.withColumn("batch_id", F.lit(upto).cast("bigint"))))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def snapshot_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> int | None:
    """Fold an update stream's output into a snapshot of the newest row per key.

    Later reads start from the snapshot and only the batches after it, so a
    long-running stream's output stays cheap to read.  Returns the last
    batch id the snapshot covers (None when nothing was written yet).
    """
    batches = existing_table(spark, path, schema + ", batch_id bigint")
    upto = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    prior_upto, prior = _latest_snapshot(spark, path, schema)
    upto_rows = batches.where(F.col("batch_id") <= F.lit(upto))
    if prior_upto is not None:
        upto_rows = (upto_rows.where(F.col("batch_id") > F.lit(prior_upto))
                     .unionByName(prior.withColumn("batch_id", F.lit(prior_upto).cast("bigint"))))
    frozen = (upto_rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
              .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))
    frozen.write.mode("overwrite").parquet(f"{_snapshot_root(path)}/upto={upto}")
    return upto


def _start(df: DataFrame, folders: JobFolders, trigger: dict, *, mode: str = "append",
           batch: Callable | None = None, fmt: str | None = None, path: str | None = None,
           partition_by: Sequence[str] = ()) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", folders.checkpoint).trigger(**trigger)
    if batch is not None:
        return w.foreachBatch(batch).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format(fmt).start(path)


# ------------------------------------------------------------------ routing

@dataclass(frozen=True)
class JdbcTarget:
    """A database table that also receives each batch's ``kafka_value`` rows.

    JDBC appends are at-least-once: a batch replayed after a crash appends
    its rows again.  The Parquet output beside it stays exactly-once.
    """
    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def append(self, rows: DataFrame) -> None:
        append_jdbc(rows, self.url, self.table, self.properties)


def start_routing(records: DataFrame, rules: Sequence[Rule], folders: JobFolders,
                  trigger: dict, topic: str = EVENTS_TOPIC,
                  table: str = "routed", max_delay: str | None = None,
                  jdbc: JdbcTarget | None = None) -> StreamingQuery:
    """Route events into ``table`` once per matching rule; quarantine the rest.

    Lookup operands are already literals in ``rules``: they were read once,
    before the stream started.  ``max_delay`` bounds the de-duplication
    state (see ``distinct_stream``); ``jdbc`` also appends the routed
    messages to a database table.
    """
    frame = event_frame(_topic(records, topic), rule_fields(rules), keep_value=True)
    rejected = F.col("reject_reason").isNotNull()
    frame = frame.select(*TOPIC_RECORD_ID, "kafka_ts", "kafka_value", "reject_reason",
                         F.when(rejected, F.col("value")).alias("value"),
                         F.array_compact(matched_rule_ids(F.col("event"), rules)).alias("rule_ids"))
    frame = drop_copies(frame.where(rejected | (F.size("rule_ids") > 0)), max_delay)
    routed_path, quarantine_path = folders.table(table), folders.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted = batch.where(F.col("reject_reason").isNull())
            routed = accepted.withColumn("rule_id", F.explode("rule_ids")).select(*ROUTED_COLUMNS)
            write_batch(routed, routed_path, batch_id)
            if jdbc is not None:
                jdbc.append(routed)
            rejected = batch.where(F.col("reject_reason").isNotNull()).select(
                *TOPIC_RECORD_ID, "reject_reason", "kafka_value", "value")
            write_batch(rejected, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return _start(frame, folders, trigger, batch=write)


def store_routed_once(spark: SparkSession, tables_dir: str, status: str = "404", ip_path: str = IP_FILE,
                      topic: str = EVENTS_TOPIC, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """The flagship rules, with matches stored by two-phase commit (see ``sinks.committed``).

    All rows of a micro-batch appear at once, and a batch repeated after a crash
    leaves each row once.
    """
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    folders = job_folders(spark, "routed_once", root)
    frame = event_frame(_topic(_records(spark, tables_dir, source), topic), rule_fields(rules))
    rule_ids = F.array_compact(matched_rule_ids(F.col("event"), rules))
    matches = frame.where(F.col("reject_reason").isNull()).select(*TOPIC_RECORD_ID, "kafka_ts", "kafka_value", rule_ids.alias("rule_ids"))
    routed = drop_copies(matches.where(F.size("rule_ids") > 0)).withColumn("rule_id", F.explode("rule_ids")).select(*ROUTED_COLUMNS)
    spark.dataSource.register(CommittedParquet)
    wait(_start(routed, folders, DRAIN, fmt=FORMAT, path=folders.table("routed")))
    return read_committed(spark, folders.table("routed"), ROUTED_SCHEMA)


def _records(spark: SparkSession, tables_dir: str, source: DataFrame | None) -> DataFrame:
    """The record stream: ``source`` when given, else the tables' message log."""
    return source if source is not None else table_stream(spark, tables_dir)


def _drain_routing(spark: SparkSession, tables_dir: str, rules: Sequence[Rule], name: str,
                   topic: str, root: str | None, source: DataFrame | None = None) -> JobFolders:
    folders = job_folders(spark, name, root)
    wait(start_routing(_records(spark, tables_dir, source), rules, folders, DRAIN, topic))
    return folders


def route_status_messages(spark: SparkSession, tables_dir: str, status: str = "404",
                          topic: str = EVENTS_TOPIC, root: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Store events whose STATUS is the JSON string ``status`` (service trigger: 1 s)."""
    rules = [Rule("status", "STATUS", STRING, trimmed(status))]
    folders = _drain_routing(spark, tables_dir, rules, "route_status", topic, root, source)
    return read_batches(spark, folders.table("routed"), ROUTED_SCHEMA) \
        .select(*TOPIC_RECORD_ID, "kafka_value")


def route_status_ip_messages(spark: SparkSession, tables_dir: str, status: str = "404",
                             ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC,
                             root: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Store events once per matching status / ip rule (service trigger: 50 s)."""
    rules = status_ip_rules(spark, tables_dir, status, ip_path)
    folders = _drain_routing(spark, tables_dir, rules, "route_status_ip", topic, root, source)
    return read_batches(spark, folders.table("routed"), ROUTED_SCHEMA)


def route_status_ip_age_messages(spark: SparkSession, tables_dir: str, status: str = "404",
                                 ip_path: str = IP_FILE, topic: str = EVENTS_TOPIC,
                                 root: str | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """The flagship: store events once per matching status / ip / age rule."""
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    folders = _drain_routing(spark, tables_dir, rules, "route_status_ip_age", topic, root, source)
    return read_batches(spark, folders.table("routed"), ROUTED_SCHEMA)


def route_status_ip_age_zip_lookup(spark: SparkSession, tables_dir: str, status: str = "404",
                                   ip_path: str = IP_FILE,
                                   age_zip: str = AGE_ZIP,
                                   topic: str = EVENTS_TOPIC, root: str | None = None,
                                   source: DataFrame | None = None) -> DataFrame:
    """The flagship routing with the age operand read from a ZIP archive.

    An unreadable archive raises before the stream starts, so nothing is written.
    """
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path, age_zip=age_zip)
    folders = _drain_routing(spark, tables_dir, rules, "route_status_ip_age_zip", topic, root, source)
    return read_batches(spark, folders.table("routed"), ROUTED_SCHEMA)


def routing_service(spark: SparkSession, records: DataFrame, rules: Sequence[Rule],
                    root: str, seconds: int = 50, topic: str = EVENTS_TOPIC,
                    max_delay: str | None = None, jdbc: JdbcTarget | None = None) -> StreamingQuery:
    """Long-running routing on a processing-time trigger (50 s by default;
    use 1 s for the single status rule)."""
    return start_routing(records, rules, JobFolders(root), every(seconds), topic,
                         max_delay=max_delay, jdbc=jdbc)


def status_service(spark: SparkSession, records: DataFrame, root: str, status: str = "404",
                   seconds: int = 1, topic: str = EVENTS_TOPIC) -> StreamingQuery:
    """Long-running single-rule routing of STATUS strings, every second."""
    rules = [Rule("status", "STATUS", STRING, trimmed(status))]
    return start_routing(records, rules, JobFolders(root), every(seconds), topic)


# ------------------------------------------------------------------ archive

ARCHIVE_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_value string"


def start_archive(records: DataFrame, folders: JobFolders, trigger: dict,
                  topic: str = ACCESS_TOPIC, table: str = "kafka_to_spark",
                  max_delay: str | None = None, jdbc: JdbcTarget | None = None) -> StreamingQuery:
    """Archive every usable message of ``topic`` unchanged; set aside null / non-UTF-8."""
    msgs = distinct_stream(records, topic, max_delay).select(
        *TOPIC_RECORD_ID, "value", message_text().alias("kafka_value"))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("kafka_value").isNull(), F.lit("not_utf8")))
    msgs = msgs.withColumn("reject_reason", reason)
    archive_path, quarantine_path = folders.table(table), folders.table("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            archived = batch.where(F.col("reject_reason").isNull()).select(*TOPIC_RECORD_ID, "kafka_value")
            write_batch(archived, archive_path, batch_id)
            if jdbc is not None:
                jdbc.append(archived)
            write_batch(batch.where(F.col("reject_reason").isNotNull())
                        .select(*TOPIC_RECORD_ID, "reject_reason", "kafka_value", "value"),
                        quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return _start(msgs, folders, trigger, batch=write)


def archive_service(spark: SparkSession, records: DataFrame, root: str, seconds: int = 10,
                    topic: str = ACCESS_TOPIC, jdbc: JdbcTarget | None = None) -> StreamingQuery:
    """Long-running archive of the access topic, every ten seconds."""
    return start_archive(records, JobFolders(root), every(seconds), topic, jdbc=jdbc)


def archive_access_messages(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC,
                            root: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Store every usable access message in table ``kafka_to_spark`` (service trigger: 10 s).

    Messages that were erased from the table since (see ``erasure``) are left out.
    """
    folders = job_folders(spark, "archive_access", root)
    wait(start_archive(_records(spark, tables_dir, source), folders, DRAIN, topic))
    return read_batches(spark, folders.table("kafka_to_spark"), ARCHIVE_SCHEMA).where(F.col("kafka_value").isNotNull())


def archive_access_to_day_folders(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                                  topic: str = ACCESS_TOPIC, root: str | None = None,
                                  source: DataFrame | None = None) -> DataFrame:
    """Archive usable access messages as Parquet, one folder per local stamp day.

    The file sink commits each micro-batch through its metadata log, so a
    failed batch leaves no files visible to readers of the folder.
    """
    folders = job_folders(spark, "archive_by_day", root)
    msgs = (distinct_stream(_records(spark, tables_dir, source), topic)
            .select(*TOPIC_RECORD_ID, message_text().alias("kafka_value"))
            .where(F.col("kafka_value").isNotNull()))
    local_ts = stamp_columns(F.col("kafka_value"), zone)["local_ts"]
    day_text = F.coalesce(F.date_format(F.to_date(local_ts), "yyyy-MM-dd"), F.lit("unparsed"))
    out = msgs.withColumn("day_text", day_text)
    path = folders.table("archive")
    wait(_start(out, folders, DRAIN, fmt="parquet", path=path, partition_by=["day_text"]))
    return spark.read.schema(out.schema).parquet(path).select(*TOPIC_RECORD_ID, "kafka_value", "day_text")


# --------------------------------------------------------- record streams

def read_topic_stream(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC,
                      root: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """One topic as a stream with the Kafka record columns, each record once."""
    folders = job_folders(spark, "topic_stream", root)
    out = distinct_stream(_records(spark, tables_dir, source), topic).select(
        "key", "value", "topic", F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"))
    path = folders.table("records")
    wait(_start(out, folders, DRAIN, fmt="parquet", path=path))
    return spark.read.schema(out.schema).parquet(path)


def stream_dedupe_by_offset(spark: SparkSession, tables_dir: str, root: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Pass each record on once, whatever micro-batch its copies arrive in."""
    folders = job_folders(spark, "dedupe_stream", root)
    out = distinct_stream(_records(spark, tables_dir, source), None)
    path = folders.table("records")
    wait(_start(out, folders, DRAIN, fmt="parquet", path=path))
    return spark.read.schema(out.schema).parquet(path)


HOURLY_SCHEMA = "topic string, hour_start timestamp, records bigint, null_values bigint, bytes bigint"


def hourly_message_volume(spark: SparkSession, tables_dir: str, root: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Records, null values and bytes per topic and UTC hour, kept as state.

    No watermark: a late record still counts in its own hour.  Each batch
    emits the hours it changed.
    """
    folders = job_folders(spark, "hourly_volume", root)
    records = _records(spark, tables_dir, source).select(*RECORD_ID, "kafka_ts", "value")
    counts = hourly_volume(distinct_stream(records, None))
    path = folders.table("volume")
    wait(_start(counts, folders, DRAIN, mode="update",
                batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, HOURLY_SCHEMA, ["topic", "hour_start"])


USER_DAY_SCHEMA = "day date, user_name string, requests bigint, total_flow bigint, apis bigint"


def streaming_user_day_stats(spark: SparkSession, tables_dir: str, root: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Per-user daily requests, flow and distinct apis, upserted every batch.

    The api set per (day, user) is the only per-key state beyond the counts
    and stays as small as the number of apis.
    """
    folders = job_folders(spark, "user_day_stream", root)
    recs = _topic(_records(spark, tables_dir, source), ACCESS_TOPIC)
    texts = recs.select(*TOPIC_RECORD_ID, "kafka_ts", message_text().alias("text")) \
        .where(F.col("text").isNotNull())
    stats = drop_copies(entries_of(texts)).groupBy("day", "user_name").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("flow").alias("total_flow"),
        F.collect_set("api").alias("api_set"))
    out = stats.select("day", "user_name", "requests", "total_flow",
                       F.size("api_set").cast("long").alias("apis"))
    path = folders.table("t_user_day_stat")
    wait(_start(out, folders, DRAIN, mode="update", batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, USER_DAY_SCHEMA, ["day", "user_name"])


USERS_PER_HOUR_SCHEMA = "hour timestamp_ntz, est_users double, entries bigint"


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str, lg_k: int = 14,
                                   root: str | None = None,
                                   source: DataFrame | None = None) -> DataFrame:
    """Streaming estimate of distinct users per local hour (HLL sketch state)."""
    folders = job_folders(spark, "users_per_hour", root)
    recs = _topic(_records(spark, tables_dir, source), ACCESS_TOPIC)
    texts = recs.select(*TOPIC_RECORD_ID, "kafka_ts", message_text().alias("text")) \
        .where(F.col("text").isNotNull())
    out = (drop_copies(entries_of(texts)).groupBy(F.date_trunc("hour", "local_ts").alias("hour"))
           .agg(approx_distinct("user_name", lg_k).alias("est_users"),
                F.count(F.lit(1)).alias("entries")))
    path = folders.table("users_per_hour")
    wait(_start(out, folders, DRAIN, mode="update", batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, USERS_PER_HOUR_SCHEMA, ["hour"])


# -------------------------------------------------------------- windows

WINDOW_RULE_SCHEMA = "window_start timestamp, window_end timestamp, rule_id string, matches bigint"


def windowed_rule_counts(spark: SparkSession, tables_dir: str, status: str = "404",
                         ip_path: str = IP_FILE, root: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Flagship matches per one-minute window of record time and rule, as state."""
    rules = status_ip_age_rules(spark, tables_dir, status, ip_path)
    folders = job_folders(spark, "windowed_rules", root)
    frame = event_frame(_topic(_records(spark, tables_dir, source), EVENTS_TOPIC), rule_fields(rules))
    matches = (frame.where(F.col("reject_reason").isNull())
               .select(*TOPIC_RECORD_ID, "kafka_ts",
                       F.array_compact(matched_rule_ids(F.col("event"), rules)).alias("rule_ids"))
               .where(F.size("rule_ids") > 0))
    routed = drop_copies(matches).withColumn("rule_id", F.explode("rule_ids"))
    counts = (routed.groupBy(F.window("kafka_ts", "1 minute").alias("w"), "rule_id")
              .agg(F.count(F.lit(1)).alias("matches"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "rule_id", "matches"))
    path = folders.table("rule_windows")
    wait(_start(counts, folders, DRAIN, mode="update", batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, WINDOW_RULE_SCHEMA, ["window_start", "window_end", "rule_id"])


SLIDING_SCHEMA = "window_start timestamp, window_end timestamp, ip string, events bigint"


def sliding_404_counts_per_ip(spark: SparkSession, tables_dir: str, root: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """404 events per client ip in 5-minute windows sliding by one minute."""
    folders = job_folders(spark, "sliding_404", root)
    frame = event_frame(_topic(_records(spark, tables_dir, source), EVENTS_TOPIC), ["STATUS", "ip"])
    ev = F.col("event")
    hits = frame.where(F.col("reject_reason").isNull() & Rule("s", "STATUS", STRING, "404").matches(ev))
    hits = drop_copies(hits.select(*TOPIC_RECORD_ID, "kafka_ts", string_member(ev, "ip").alias("ip"))
                       .where(F.col("ip").isNotNull()))
    counts = (hits.groupBy(F.window("kafka_ts", "5 minutes", "1 minute").alias("w"), "ip")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "ip", "events"))
    path = folders.table("sliding_404")
    wait(_start(counts, folders, DRAIN, mode="update", batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, SLIDING_SCHEMA, ["window_start", "window_end", "ip"])


EVENT_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, events bigint"


def watermarked_window_counts(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes",
                              max_ahead: str = "1 hour", root: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Per-minute event counts by the events' own time, with a lateness limit.

    The watermark trails the latest event time seen by ``lateness``.  A
    record older than the watermark of the previous micro-batch arrives after
    its window closed and is dropped, and closed windows leave the state.
    Counts are emitted as they change, so the newest windows appear too.
    Events without a readable time are left out, and so are those dated more
    than ``max_ahead`` after their record: one wrong clock would otherwise move
    the watermark past all others.
    """
    folders = job_folders(spark, "watermarked_windows", root)
    frame = event_frame(_topic(_records(spark, tables_dir, source), EVENTS_TOPIC), ["ts"])
    timed = (frame.where(F.col("reject_reason").isNull())
             .select(*TOPIC_RECORD_ID, "kafka_ts", event_instant().alias("event_ts"))
             .where(F.col("event_ts") <= F.col("kafka_ts") + F.expr(f"interval {max_ahead}")))
    timed = drop_copies(timed).select("event_ts")
    counts = (timed.withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events"))
    path = folders.table("event_windows")
    wait(_start(counts, folders, DRAIN, mode="update", batch=lambda df, bid: write_batch(df, path, bid)))
    return read_latest(spark, path, EVENT_WINDOW_SCHEMA, ["window_start", "window_end"])
