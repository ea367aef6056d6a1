"""Stop-and-resume run of the flagship routing stream.

The first half of the record times lands as files and is routed; the stream
stops.  After the rest has landed it starts again on the same checkpoint, and once
more with nothing new.  The routed table then equals the batch result: every
(partition, offset, rule) exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.plans.routing import ROUTED_SCHEMA, status_ip_age_rules
from logsieve.sources.records import read_records
from logsieve.sources.stream import folder_stream
from logsieve.streaming.jobs import read_batches, start_routing
from logsieve.streaming.runner import DRAIN, job_folders, wait

def resume_routing_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship matches after the stream was stopped half-way and started again."""
    folders = job_folders(spark, "resume_routing")
    landing = folders.table("landing")
    records = read_records(spark, tables_dir)
    middle = F.lit(records.select(F.min("kafka_ts") + (F.max("kafka_ts") - F.min("kafka_ts")) / 2).first()[0])

    def run() -> None:
        rules = status_ip_age_rules(spark, tables_dir)  # lookups re-read at each start
        wait(start_routing(folder_stream(spark, f"{landing}/*"), rules, folders, DRAIN))

    records.where(F.col("kafka_ts") < middle).write.parquet(f"{landing}/first")
    run()
    records.where(F.coalesce(F.col("kafka_ts") >= middle, F.lit(True))).write.parquet(f"{landing}/second")
    run()
    run()
    return read_batches(spark, folders.table("routed"), ROUTED_SCHEMA)
