"""Record-level jobs over the message log: decode, de-duplicate, profile.

Each job takes the folder of input tables and returns a DataFrame.  Copies
of a replayed record are dropped on the record id after the needed columns
have been derived, so the de-duplication shuffle moves narrow rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.stamps import utc_hour_start
from logsieve.operators.quarantine import reject_reason
from logsieve.operators.sessions import sessions
from logsieve.session import run_folder
from logsieve.sinks.tables import write_table
from logsieve.sources.records import (ACCESS_TOPIC, EVENTS_TOPIC, RECORD_ID, TOPIC_RECORD_ID,
                                      distinct_records, message_text, read_records, topic_records)
from logsieve.functions.json_members import with_event


def project_message_value(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Drop the message key and keep the value as UTF-8 text (null if invalid)."""
    recs = topic_records(read_records(spark, tables_dir), topic)
    return distinct_records(
        recs.select("kafka_partition", "kafka_offset", message_text().alias("value_text")),
        TOPIC_RECORD_ID)


def dedupe_replayed_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep one copy of each record and write the result as a table."""
    target = target or run_folder(spark, "kafka_records_distinct")
    write_table(distinct_records(read_records(spark, tables_dir)), target, mode="overwrite")
    return spark.read.parquet(target)


def message_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and byte sizes per topic and partition, with null and empty values."""
    recs = read_records(spark, tables_dir).select(
        *RECORD_ID, F.octet_length("value").cast("long").alias("n_bytes"))
    return (distinct_records(recs).groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_bytes").isNull()).alias("null_values"),
        F.count_if(F.col("n_bytes") == 0).alias("empty_values"),
        F.min("n_bytes").alias("min_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.sum("n_bytes").alias("total_bytes"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset")))


def list_missing_offsets(spark: SparkSession, tables_dir: str, block: int = 1_000_000) -> DataFrame:
    """Unbroken ranges of offsets without a record, per topic and partition.

    Offsets are sorted in blocks of ``block``, and the step from one block to the
    next is taken between the blocks' edge records, so no task holds a whole
    partition.  ``before_ts`` and ``after_ts`` are the times of the records around
    the gap.
    """
    part = ["topic", "kafka_partition"]
    record = F.struct("kafka_offset", "kafka_ts")
    recs = distinct_records(read_records(spark, tables_dir).select(*RECORD_ID, "kafka_ts")).select(
        *part, F.floor(F.col("kafka_offset") / F.lit(block)).alias("block"), record.alias("record"))
    inside = Window.partitionBy(*part, "block").orderBy("record")
    between = Window.partitionBy(*part).orderBy("block")
    steps = recs.select(*part, F.col("record").alias("a"), F.lead("record").over(inside).alias("b"))
    edges = (recs.groupBy(*part, "block").agg(F.min("record").alias("first"), F.max("record").alias("a"))
             .select(*part, "a", F.lead("first").over(between).alias("b")))
    first, last = F.col("a.kafka_offset") + 1, F.col("b.kafka_offset") - 1
    return steps.union(edges).where(last >= first).select(
        *part, first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("a.kafka_ts").alias("before_ts"), F.col("b.kafka_ts").alias("after_ts"))


def messages_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and key (null key included) and the key's share."""
    recs = distinct_records(read_records(spark, tables_dir).select(*RECORD_ID, "key"))
    per_partition = recs.groupBy("topic", "key", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_partition.groupBy("topic", "key").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions")).checkpoint()
    # Topic totals come from the saved per-key counts, so the record scan and
    # its de-duplication run once; the totals are one row per topic.
    per_topic = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return (per_key.join(per_topic, "topic")
            .select("topic", "key", "records",
                    (F.col("records") / F.col("topic_records")).alias("share"),
                    "partitions"))


def heavy_hitter_keys(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Keys carrying at least ``share`` of all records (null key included).

    Counts are exact: a per-key count aggregates partially on every task, so a
    hot key costs no more than a cold one.
    """
    recs = distinct_records(read_records(spark, tables_dir).select(*RECORD_ID, "key"))
    per_key = recs.groupBy("key").agg(F.count(F.lit(1)).alias("est_records")).checkpoint()
    total = per_key.select(F.sum("est_records")).scalar()
    return per_key.where(F.col("est_records") >= F.lit(Decimal(str(share))) * F.lit(total))


def replayed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay rate per topic and partition: deliveries, distinct records, and
    records delivered more than once."""
    per_record = (read_records(spark, tables_dir).groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("copies")))
    return per_record.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("copies") > 1).alias("replayed_records"))


def key_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per message key, split at gaps over ``gap_minutes``."""
    recs = distinct_records(
        read_records(spark, tables_dir).where(F.col("key").isNotNull())
        .select(*RECORD_ID, "key", "kafka_ts"))
    return sessions(recs, "key", "kafka_ts", gap_minutes * 60_000_000, label="topic")


def quarantine_verdicts(spark: SparkSession, tables_dir: str,
                        json_topics: tuple[str, ...] = (EVENTS_TOPIC,),
                        max_bytes: int = 65536) -> DataFrame:
    """Every delivery with its reject reason (null when accepted) and raw value; copies are not dropped."""
    recs = read_records(spark, tables_dir)
    is_json = F.col("topic").isin(list(json_topics)) if json_topics else F.lit(False)
    texts = recs.select(*RECORD_ID, "kafka_ts", "value", message_text().alias("text"))
    # Only JSON-topic messages within the byte limit go through the parser.
    parsed = with_event(texts.withColumn(
        "json_text", F.when(is_json & (F.octet_length("value") <= max_bytes), F.col("text"))),
        "json_text", (), "parsed")
    reason = reject_reason(F.col("value"), F.col("text"), is_json_topic=is_json,
                           is_object=F.col("parsed.is_object"), max_bytes=max_bytes)
    return parsed.select(*RECORD_ID, "kafka_ts", "value", reason.alias("reject_reason"))


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str,
                                json_topics: tuple[str, ...] = (EVENTS_TOPIC,),
                                max_bytes: int = 65536, quarantine: str | None = None) -> DataFrame:
    """Label every record accepted or rejected; write rejects to a quarantine table."""
    verdicts = quarantine_verdicts(spark, tables_dir, json_topics, max_bytes)
    kept_value = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    # Both results below come from this one pass over the messages.
    verdicts = distinct_records(verdicts.select(*RECORD_ID, "kafka_ts", kept_value, "reject_reason")).checkpoint()
    quarantine = quarantine or run_folder(spark, "quarantine")
    write_table(verdicts.where(F.col("reject_reason").isNotNull()), quarantine, mode="overwrite")
    return verdicts.select(*RECORD_ID, F.col("reject_reason").isNull().alias("accepted"),
                           "reject_reason")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and reject reason, 'accepted' counted as a reason."""
    v = distinct_records(quarantine_verdicts(spark, tables_dir).drop("value"))
    return (v.groupBy("topic", F.coalesce("reject_reason", F.lit("accepted")).alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("records")))


def quarantine_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic, reason and UTC hour of arrival, to see when
    bad input started."""
    v = distinct_records(quarantine_verdicts(spark, tables_dir).drop("value")
                         .where(F.col("reject_reason").isNotNull()))
    return (v.groupBy("topic", "reject_reason",
                      utc_hour_start(F.col("kafka_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records")))


def flag_messages_containing(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC,
                             needle: str = "404") -> DataFrame:
    """Messages whose text contains ``needle`` anywhere (case-sensitive)."""
    text = message_text()
    recs = topic_records(read_records(spark, tables_dir), topic)
    hits = recs.select("kafka_partition", "kafka_offset", text.alias("kafka_value")) \
        .where(F.col("kafka_value").contains(needle))
    return distinct_records(hits, TOPIC_RECORD_ID)


def select_from_message_view(spark: SparkSession, tables_dir: str,
                             sql: str = "select day from logtable", view: str = "logtable",
                             topic: str = ACCESS_TOPIC) -> DataFrame:
    """Expose messages as a one-column view ``day`` and run ``sql`` over it."""
    recs = topic_records(read_records(spark, tables_dir), topic)
    msgs = distinct_records(recs.select("kafka_partition", "kafka_offset",
                                        message_text().alias("day")), TOPIC_RECORD_ID)
    msgs.where(F.col("day").isNotNull()).select("day").createOrReplaceTempView(view)
    return spark.sql(sql)


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, null values and bytes per topic and UTC hour (distinct records)."""
    return (records.groupBy("topic", utc_hour_start(F.col("kafka_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("bytes")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the input tables, one statement per job
# above; the tests run them on DuckDB and compare the rows with Spark's.

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM kafka_records"

PROJECT_MESSAGE_VALUE_SQL = r"""
SELECT DISTINCT kafka_partition, kafka_offset, try(decode(value)) AS value_text
FROM kafka_records WHERE topic = 'access_log'
"""

MESSAGE_LENGTH_STATS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset,
                           CAST(octet_length(value) AS BIGINT) AS n FROM kafka_records)
SELECT topic, kafka_partition, count(*) AS records,
       count(*) FILTER (WHERE n IS NULL) AS null_values,
       count(*) FILTER (WHERE n = 0) AS empty_values,
       min(n) AS min_bytes, max(n) AS max_bytes, CAST(sum(n) AS BIGINT) AS total_bytes,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM r GROUP BY topic, kafka_partition
"""

MESSAGES_PER_KEY_SQL = r"""
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, key FROM kafka_records)
SELECT topic, key, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       count(DISTINCT kafka_partition) AS partitions
FROM r GROUP BY topic, key
"""

HEAVY_HITTER_KEYS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, key FROM kafka_records),
     c AS (SELECT key, count(*) AS est_records FROM r GROUP BY key)
SELECT key, est_records FROM c WHERE est_records >= 0.05 * (SELECT count(*) FROM r)
"""

KEY_SESSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, key, kafka_ts
           FROM kafka_records WHERE key IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(kafka_ts) OVER w IS NULL
                           OR epoch_us(kafka_ts) - epoch_us(lag(kafka_ts) OVER w) > 1800000000
                          THEN 1 ELSE 0 END AS opens
           FROM r WINDOW w AS (PARTITION BY key ORDER BY kafka_ts)),
     s AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY kafka_ts, opens DESC
                                      ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT key, min(kafka_ts) AS session_start, max(kafka_ts) AS session_end,
       count(*) AS records, count(DISTINCT topic) AS topics
FROM s GROUP BY key, session_no
"""

FLAG_MESSAGES_CONTAINING_SQL = r"""
SELECT DISTINCT kafka_partition, kafka_offset, try(decode(value)) AS kafka_value
FROM kafka_records
WHERE topic = 'access_log' AND contains(try(decode(value)), '404')
"""

SELECT_FROM_MESSAGE_VIEW_SQL = r"""
SELECT day FROM (SELECT DISTINCT kafka_partition, kafka_offset, try(decode(value)) AS day
                 FROM kafka_records WHERE topic = 'access_log')
WHERE day IS NOT NULL
"""

HOURLY_MESSAGE_VOLUME_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM kafka_records)
SELECT topic, to_timestamp(floor(epoch(kafka_ts) / 3600) * 3600) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM r GROUP BY 1, 2
"""

READ_TOPIC_STREAM_SQL = r"""
SELECT DISTINCT key, value, topic, kafka_partition AS partition, kafka_offset AS "offset",
       kafka_ts AS "timestamp"
FROM kafka_records WHERE topic = 'access_log'
"""

ARCHIVE_ACCESS_MESSAGES_SQL = r"""
SELECT kafka_partition, kafka_offset, kafka_value
FROM (SELECT DISTINCT kafka_partition, kafka_offset, try(decode(value)) AS kafka_value
      FROM kafka_records WHERE topic = 'access_log')
WHERE kafka_value IS NOT NULL
"""

REPLAYED_DELIVERIES_SQL = r"""
WITH c AS (SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
           FROM kafka_records GROUP BY topic, kafka_partition, kafka_offset)
SELECT topic, kafka_partition, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS records,
       count(*) FILTER (WHERE copies > 1) AS replayed_records
FROM c GROUP BY topic, kafka_partition
"""

LIST_MISSING_OFFSETS_SQL = """
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts FROM kafka_records),
n AS (SELECT *, lead(kafka_offset) OVER w AS following, lead(kafka_ts) OVER w AS after_ts
      FROM r WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset))
SELECT topic, kafka_partition, kafka_offset + 1 AS first_missing, following - 1 AS last_missing,
       following - kafka_offset - 1 AS missing, kafka_ts AS before_ts, after_ts
FROM n WHERE following > kafka_offset + 1
"""
