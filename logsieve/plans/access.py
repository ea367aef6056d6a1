"""Access-log jobs: stamps, typed entries and the user / day / api reports.

``access_entries`` is the shared start: distinct access records parsed into
``local_ts, day, api, user_name, flow``.  Top-k reports rank inside each day
with ``row_number() <= k``, which Spark turns into a per-task group limit
before the shuffle, so a day with millions of users ships only k rows per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.stamps import DEFAULT_ZONE
from logsieve.operators.access import entries, stamp_columns, tokens, usage
from logsieve.session import run_folder
from logsieve.sinks.tables import overwrite_partitions, upsert_by_key, write_table
from logsieve.sources.records import (ACCESS_TOPIC, TOPIC_RECORD_ID, distinct_records,
                                      message_text, read_records, topic_records)


def access_texts(records: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Access deliveries with non-null, valid UTF-8 text."""
    return (topic_records(records, topic).select(*TOPIC_RECORD_ID, "kafka_ts", message_text().alias("text"))
            .where(F.col("text").isNotNull()))


def entries_of(texts: DataFrame) -> DataFrame:
    """Typed entries of access texts (copies not dropped)."""
    return entries(texts, "text", ["kafka_partition", "kafka_offset", "kafka_ts"])


def access_entries(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Typed entries of the access topic, one per record."""
    return distinct_records(entries_of(access_texts(read_records(spark, tables_dir), topic)),
                            TOPIC_RECORD_ID)


def parse_access_entries(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Well-formed access lines as typed entries: stamp, day, api, user, flow.

    The zone only affects epoch values, which entries do not carry.
    """
    return access_entries(spark, tables_dir)


USAGE_SCHEMA = ("kafka_partition int, kafka_offset bigint, day date, local_ts timestamp_ntz, api string, "
                "api_url string, api_prefix string, user_name string, user_id string, flow bigint")


def load_access_usage(spark: SparkSession, tables_dir: str, target: str | None = None,
                      topic: str = ACCESS_TOPIC) -> DataFrame:
    """Access lines of every documented layout as one usage table.

    One pass writes two Parquet folders below ``target``: ``accepted=true`` holds
    the usage rows, ``accepted=false`` every other record with its partition,
    offset and raw value.  Returns the usage rows.
    """
    target = target or run_folder(spark, "access_usage")
    lines = topic_records(read_records(spark, tables_dir), topic).select(
        *TOPIC_RECORD_ID, "value", usage(tokens(message_text())).alias("usage"))
    accepted = F.col("usage").isNotNull()
    rows = distinct_records(lines.select(*TOPIC_RECORD_ID, "usage", accepted.alias("accepted"),
                                         F.when(~accepted, F.col("value")).alias("value")), TOPIC_RECORD_ID)
    write_table(rows.select(*TOPIC_RECORD_ID, "usage.*", "value", "accepted"), target, "overwrite", ["accepted"])
    return (spark.read.schema(USAGE_SCHEMA + ", accepted boolean").parquet(target)
            .where("accepted").drop("accepted"))


def parse_log_timestamp(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Leading stamp of every access line: text, local time and epoch ms in ``zone``."""
    texts = access_texts(read_records(spark, tables_dir))
    cols = stamp_columns(F.col("text"), zone)
    rows = texts.select(*TOPIC_RECORD_ID, *[c.alias(n) for n, c in cols.items()])
    return distinct_records(rows, TOPIC_RECORD_ID)


def derive_log_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Local calendar day of each access line's stamp, as a date and as text."""
    texts = access_texts(read_records(spark, tables_dir))
    local_ts = stamp_columns(F.col("text"), zone)["local_ts"]
    day = F.to_date(local_ts)
    rows = texts.select(*TOPIC_RECORD_ID, day.alias("day"),
                        F.date_format(day, "yyyy-MM-dd").alias("day_text"))
    return distinct_records(rows, TOPIC_RECORD_ID)


def user_stats(entries: DataFrame) -> DataFrame:
    """Requests, total and largest flow, first and last day per user."""
    return entries.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_sum("flow").alias("total_flow"),
        F.max("flow").alias("max_flow"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def user_request_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per user: requests, total and largest flow, first and last active day.

    Written as table ``t_user_stat``, replacing its previous content.
    """
    target = target or run_folder(spark, "t_user_stat")
    stats = user_stats(access_entries(spark, tables_dir))
    write_table(stats, target, mode="overwrite")
    return spark.read.schema(stats.schema).parquet(target)


def user_day_stats(entries: DataFrame) -> DataFrame:
    """Requests, total flow and distinct apis per (day, user)."""
    return entries.groupBy("day", "user_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_sum("flow").alias("total_flow"),
        F.count_distinct("api").alias("apis"))


def user_day_request_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per user and local day: requests, total flow, distinct apis.

    Upserted into table ``t_user_day_stat`` by ``(day, user_name)``: a rerun
    replaces rows instead of adding them.
    """
    target = target or run_folder(spark, "t_user_day_stat")
    stats = user_day_stats(access_entries(spark, tables_dir))
    upsert_by_key(spark, stats, target, ["day", "user_name"], ["day"])
    return spark.read.schema(stats.schema).parquet(target).select("day", "user_name", "requests", "total_flow", "apis")


def day_request_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per local day: requests, distinct users and apis, total flow.

    Upserted into table ``t_day_stat`` by day (one partition per day).
    """
    target = target or run_folder(spark, "t_day_stat")
    stats = access_entries(spark, tables_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("api").alias("apis"),
        F.try_sum("flow").alias("total_flow"))
    overwrite_partitions(stats, target, ["day"])
    return spark.read.schema(stats.schema).parquet(target).select("day", "requests", "users", "apis", "total_flow")


def _ranked(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_users_by_flow(spark: SparkSession, tables_dir: str, k: int = 10,
                      target: str | None = None) -> DataFrame:
    """The ``k`` users with most flow (ties by name), written as ``t_top_stat``."""
    target = target or run_folder(spark, "t_top_stat")
    stats = user_stats(access_entries(spark, tables_dir))
    top = stats.orderBy(F.col("total_flow").desc(), F.col("user_name")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_flow").desc(), F.col("user_name"))))
    stats = ranked.select("rank", "user_name", "total_flow", "requests")
    write_table(stats, target, mode="overwrite")
    return spark.read.schema(stats.schema).parquet(target)


def top_users_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each local day, the ``k`` users with most flow that day."""
    stats = user_day_stats(access_entries(spark, tables_dir))
    return _ranked(stats, ["day"], [F.col("total_flow").desc(), F.col("user_name")], k) \
        .select("day", "rank", "user_name", "total_flow", "requests")


def top_apis_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each local day, the ``k`` most requested apis."""
    per_api = access_entries(spark, tables_dir).groupBy("day", "api").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("flow").alias("total_flow"))
    return _ranked(per_api, ["day"], [F.col("requests").desc(), F.col("api")], k) \
        .select("day", "rank", "api", "requests", "total_flow")


def flow_rollup_day_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and flow per (day, api), per day and in total, in one result."""
    rolled = access_entries(spark, tables_dir).rollup("day", "api").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("flow").alias("total_flow"),
        F.grouping_id().alias("gid"))
    # A rollup of no rows has no grand total; add the one of an empty log.
    none = rolled.groupBy().agg(F.count(F.lit(1)).alias("rows")).where("rows = 0").select(
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("api"),
        F.lit(0).cast("long").alias("requests"), F.lit(None).cast("long").alias("total_flow"),
        F.lit(3).cast("long").alias("gid"))
    rolled = rolled.unionByName(none)
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "day", "api", "requests", "total_flow")


def cumulative_user_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's daily flow with the running total and the active-day number.

    The window holds one user's active days, bounded by the calendar, not by
    the user's request count.
    """
    stats = user_day_stats(access_entries(spark, tables_dir))
    w = Window.partitionBy("user_name").orderBy("day")
    return stats.select(
        "user_name", "day", F.col("total_flow").alias("day_flow"),
        F.try_sum("total_flow").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_flow"),
        F.row_number().over(w).alias("active_day_no"))


def approx_flow_quantiles_per_api(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Exact entry count and approximate p50 / p95 / p99 flow per api.

    ``percentile_approx`` merges per-task sketches; ``accuracy`` 10,000 bounds
    the rank error at 1/10,000 of the entries.
    """
    q = F.percentile_approx("flow", [0.5, 0.95, 0.99], accuracy)
    return (access_entries(spark, tables_dir).groupBy("api")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("api", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the input tables; the tests run it on
# DuckDB and compare the rows with the jobs above.

ACCESS_TEXTS_SQL = r"""
access_texts AS (
  SELECT * FROM (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, try(decode(value)) AS text
                 FROM kafka_records WHERE topic = 'access_log')
  WHERE text IS NOT NULL)"""

ACCESS_ENTRIES_SQL = "WITH " + ACCESS_TEXTS_SQL + r""",
tokenised AS (
  SELECT *, regexp_split_to_array(regexp_replace(text, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS tok
  FROM access_texts),
parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') END AS local_ts,
         tok[2] AS api, tok[3] AS user_name,
         CASE WHEN regexp_full_match(tok[4], '[0-9]+') THEN try_cast(tok[4] AS BIGINT) END AS flow
  FROM tokenised WHERE len(tok) = 4),
entries AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, local_ts, CAST(local_ts AS DATE) AS day,
         api, user_name, flow
  FROM parsed WHERE local_ts IS NOT NULL AND flow IS NOT NULL)
"""

PARSE_ACCESS_ENTRIES_SQL = ACCESS_ENTRIES_SQL + "SELECT * FROM entries"

USER_REQUEST_STATS_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT user_name, count(*) AS requests, CAST(sum(flow) AS BIGINT) AS total_flow,
       max(flow) AS max_flow, min(day) AS first_day, max(day) AS last_day
FROM entries GROUP BY user_name
"""

USER_DAY_REQUEST_STATS_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT day, user_name, count(*) AS requests, CAST(sum(flow) AS BIGINT) AS total_flow,
       count(DISTINCT api) AS apis
FROM entries GROUP BY day, user_name
"""

DAY_REQUEST_STATS_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT day, count(*) AS requests, count(DISTINCT user_name) AS users,
       count(DISTINCT api) AS apis, CAST(sum(flow) AS BIGINT) AS total_flow
FROM entries GROUP BY day
"""

TOP_USERS_BY_FLOW_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY total_flow DESC, user_name) AS INTEGER) AS rank,
       user_name, total_flow, requests
FROM (SELECT user_name, CAST(sum(flow) AS BIGINT) AS total_flow, count(*) AS requests
      FROM entries GROUP BY user_name)
ORDER BY rank LIMIT 10
"""

TOP_USERS_PER_DAY_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT day, rank, user_name, total_flow, requests FROM (
  SELECT day, user_name, total_flow, requests,
         CAST(row_number() OVER (PARTITION BY day ORDER BY total_flow DESC, user_name) AS INTEGER) AS rank
  FROM (SELECT day, user_name, CAST(sum(flow) AS BIGINT) AS total_flow, count(*) AS requests
        FROM entries GROUP BY day, user_name))
WHERE rank <= 3
"""

TOP_APIS_PER_DAY_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT day, rank, api, requests, total_flow FROM (
  SELECT day, api, requests, total_flow,
         CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, api) AS INTEGER) AS rank
  FROM (SELECT day, api, count(*) AS requests, CAST(sum(flow) AS BIGINT) AS total_flow
        FROM entries GROUP BY day, api))
WHERE rank <= 3
"""

FLOW_ROLLUP_DAY_API_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT CAST(2 - grouping(day) - grouping(api) AS INTEGER) AS level, day, api,
       count(*) AS requests, CAST(sum(flow) AS BIGINT) AS total_flow
FROM entries GROUP BY ROLLUP (day, api)
"""

CUMULATIVE_USER_FLOW_SQL = ACCESS_ENTRIES_SQL + r"""
SELECT user_name, day, day_flow,
       CAST(sum(day_flow) OVER (PARTITION BY user_name ORDER BY day) AS BIGINT) AS running_flow,
       CAST(row_number() OVER (PARTITION BY user_name ORDER BY day) AS INTEGER) AS active_day_no
FROM (SELECT user_name, day, CAST(sum(flow) AS BIGINT) AS day_flow FROM entries GROUP BY user_name, day)
"""

PARSE_LOG_TIMESTAMP_SQL = "WITH " + ACCESS_TEXTS_SQL + r""",
stamped AS (
  SELECT kafka_partition, kafka_offset, regexp_extract(text, '^[^ \t]*') AS daystr FROM access_texts),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(daystr, '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(daystr, '%Y-%m-%d%H:%M:%S') END AS local_ts
  FROM stamped)
SELECT kafka_partition, kafka_offset, daystr, local_ts,
       epoch_ms(timezone('Asia/Shanghai', local_ts)) AS epoch_ms
FROM parsed
"""

DERIVE_LOG_DAY_SQL = "WITH " + ACCESS_TEXTS_SQL + r""",
parsed AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN regexp_full_match(regexp_extract(text, '^[^ \t]*'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(regexp_extract(text, '^[^ \t]*'), '%Y-%m-%d%H:%M:%S') AS DATE)
         END AS day
  FROM access_texts)
SELECT kafka_partition, kafka_offset, day, strftime(day, '%Y-%m-%d') AS day_text FROM parsed
"""

# The archive by day folder lives in the streaming jobs; its rows are the
# archived access texts with the local day of their stamp, or 'unparsed'.
ARCHIVE_ACCESS_TO_DAY_FOLDERS_SQL = "WITH " + ACCESS_TEXTS_SQL + r"""
SELECT kafka_partition, kafka_offset, text AS kafka_value,
       coalesce(CASE WHEN regexp_full_match(regexp_extract(text, '^[^ \t]*'),
                                            '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN strftime(try_strptime(regexp_extract(text, '^[^ \t]*'), '%Y-%m-%d%H:%M:%S'),
                                   '%Y-%m-%d') END,
                'unparsed') AS day_text
FROM access_texts
"""
