"""Table sinks: Parquet folders, idempotent batch folders and JDBC.

Spark's file commit protocol writes task output to a staging area and only
moves it into place when the job commits, so readers never see the files of
a failed write.  Streaming jobs write each micro-batch into its own
``batch_id=N`` folder with mode ``overwrite``: a batch replayed after a crash
replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.session import run_folder

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps never repeat its work."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def existing_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet.  Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch so that replaying it leaves one copy."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all ``batch_id=N`` folders under ``path`` (empty when none)."""
    rows = existing_table(spark, path, schema + ", batch_id bigint")
    return spark.createDataFrame([], schema) if rows is None else rows.drop("batch_id")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (an upsert by partition).

    Rows are gathered by partition first: small partitions become one file each,
    large ones are split over several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                  partition_by: list[str]) -> None:
    """Insert or replace rows by ``keys`` in a table partitioned by ``partition_by``.

    Only the partitions that ``updates`` touches are rewritten: their current
    rows minus the replaced keys, plus the updates.  The merged partitions are
    materialised with a reliable checkpoint before the overwrite, so the
    write never reads the files it replaces.
    """
    current = existing_table(spark, path, updates.schema)
    if current is None:
        overwrite_partitions(updates, path, partition_by)
        return
    # The updates feed three branches below; compute them once.
    updates = updates.checkpoint(eager=True)
    touched = updates.select(*partition_by).distinct()
    kept = (current.join(touched, partition_by, "left_semi")
            .join(updates.select(*keys), keys, "left_anti"))
    merged = kept.unionByName(updates.select(*current.columns)).checkpoint(eager=True)
    overwrite_partitions(merged, path, partition_by)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column: str = "kafka_value", batch_size: int = 1000,
                connections: int | None = None) -> None:
    """Append one text column to a database table through Spark's JDBC writer.

    Rows are sent in batches of ``batch_size`` on one connection per
    partition; ``connections`` caps the partitions and so the connections.
    """
    if not _IDENTIFIER.fullmatch(table):
        raise ValueError(f"not a table identifier: {table!r}")
    out = df.select(F.col(column))
    if connections is not None:
        out = out.coalesce(connections)
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_size))
    out.write.mode("append").jdbc(url, table, properties=opts)
