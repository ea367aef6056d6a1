"""Clients that succeed right after several failures, as when someone guesses a password.

The stream keeps each client's failures and successes, a narrow row each.  Matches are
found over what is stored, so a late record takes its place by its time and
changes the matches around it, as if it had come in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.json_members import string_member
from logsieve.plans.events import error_status, event_frame
from logsieve.sinks.tables import read_batches, write_batch
from logsieve.sources.records import EVENTS_TOPIC, TOPIC_RECORD_ID
from logsieve.streaming import jobs
from logsieve.streaming.runner import DRAIN, job_folders, wait

ATTEMPTS_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, ip string, failed boolean"


def attempts(records: DataFrame) -> DataFrame:
    """Failures (4xx, 5xx) and successes (2xx) of each ip, from a batch or a stream of deliveries."""
    event = F.col("event")
    failed = F.when(error_status(event), True).when(string_member(event, "STATUS").rlike(r"\A2[0-9]{2}\z"), False)
    rows = event_frame(records, ["STATUS", "ip"]).where(F.col("reject_reason").isNull()).select(
        *TOPIC_RECORD_ID, "kafka_ts", string_member(event, "ip").alias("ip"), failed.alias("failed"))
    return rows.where(F.col("ip").isNotNull() & F.col("failed").isNotNull())


def successes_after_failures(rows: DataFrame, failures: int = 3, span_seconds: int = 600) -> DataFrame:
    """Successes whose ``failures`` direct predecessors of the same ip all failed within ``span_seconds``.

    ``rows`` are distinct attempts.  Time is cut into stretches as long as the span, and
    each stretch is sorted with the one before it.  That covers all predecessors that
    can matter, and a hot client is spread over many tasks.
    """
    micros = F.unix_micros("kafka_ts")
    stretch = F.floor(micros / F.lit(span_seconds * 1_000_000))
    own = F.explode(F.array(F.struct(stretch.alias("stretch"), F.lit(True).alias("judged")),
                            F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("judged"))))
    placed = rows.withColumn("at", own).select(*rows.columns, "at.stretch", "at.judged")
    before = (Window.partitionBy("ip", "stretch").orderBy("kafka_ts", *TOPIC_RECORD_ID).rowsBetween(-failures, -1))
    found = placed.select("*", F.count_if("failed").over(before).alias("failures"),
                          F.min("kafka_ts").over(before).alias("first_failure_ts"))
    close = micros - F.unix_micros("first_failure_ts") <= span_seconds * 1_000_000
    return (found.where(F.col("judged") & ~F.col("failed") & (F.col("failures") == failures) & close)
            .select(*TOPIC_RECORD_ID, "ip", "first_failure_ts", F.col("kafka_ts").alias("success_ts")))


def success_after_failures(spark: SparkSession, tables_dir: str, failures: int = 3, span_seconds: int = 600,
                           topic: str = EVENTS_TOPIC, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Clients whose request succeeds right after ``failures`` failures in a short time.

    The attempts are stored batch by batch, and a job restarted with the same ``root`` goes on
    where it stopped.
    """
    folders = job_folders(spark, "success_after_failures", root)
    records = jobs._records(spark, tables_dir, source).where(F.col("topic") == topic)
    path = folders.table("attempts")
    wait(jobs._start(jobs.drop_copies(attempts(records)), folders, DRAIN, batch=lambda df, bid: write_batch(df, path, bid)))
    return successes_after_failures(read_batches(spark, path, ATTEMPTS_SCHEMA), failures, span_seconds)
