"""Erasing users from the stored archive of access messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.access import tokens, usage
from logsieve.session import run_folder
from logsieve.sinks.tables import existing_table, overwrite_partitions, saved
from logsieve.sources.records import TOPIC_RECORD_ID
from logsieve.streaming.jobs import ARCHIVE_SCHEMA, archive_access_messages

USERS = ("用户七", "Zoë")


def erase_users(spark: SparkSession, archive: str, users: Iterable[str | None]) -> None:
    """Remove every message about one of ``users`` from the table folder ``archive``.

    A usage line is about its user name.  Any other message is about all of its
    tokens, since its layout is unknown.  Names must be equal character for
    character.  Only batches with such messages are rewritten, and they stay as
    they were until all new files are complete.  An erased record keeps its
    partition and offset with a null ``kafka_value``.  Erase while no archive job
    runs: a batch that such a job repeats is stored whole again.
    """
    stored = existing_table(spark, archive, ARCHIVE_SCHEMA + ", batch_id bigint")
    if stored is None:
        return
    key = ["batch_id", *TOPIC_RECORD_ID]
    names = spark.createDataFrame([(u,) for u in {*users} - {None, ""}], "name string")
    said = tokens(F.col("kafka_value"))
    used = usage(said)["user_name"]
    about = F.when(used.isNotNull(), F.array(used)).otherwise(said)
    erased = saved(stored.select(*key, F.explode(about).alias("name")).join(names, "name", "left_semi")
                   .select(*key, F.lit(True).alias("erased")).distinct(), "erased_messages")
    touched = stored.join(erased.select("batch_id").distinct(), "batch_id", "left_semi")
    value = F.when(F.col("erased").isNull(), F.col("kafka_value")).alias("kafka_value")
    # Written first, since the overwrite replaces the files that it would read.
    left = saved(touched.join(erased, key, "left").select(*TOPIC_RECORD_ID, value, "batch_id"), "remaining_messages")
    overwrite_partitions(left, archive, ["batch_id"])


def erase_users_from_archive(spark: SparkSession, tables_dir: str, users: Iterable[str | None] = USERS,
                             root: str | None = None) -> DataFrame:
    """Bring the archive below ``root`` up to date, erase ``users`` and return the messages that remain."""
    root = root or run_folder(spark, "archive_access")
    archive_access_messages(spark, tables_dir, root=root)
    erase_users(spark, f"{root}/kafka_to_spark", users)
    return archive_access_messages(spark, tables_dir, root=root)
