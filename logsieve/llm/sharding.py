"""Sharding by vector bin packing: shards equal in bytes, tokens and rows at once.

Documents with equal texts form a group that stays together.  Groups are dealt
into a bounded number of units (large groups are units of their own, and a
group too large for one shard becomes several).  The units, largest first, go to
the shard where the dot product of the unit's load with the shard's residual
capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.mixing import word_list
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

#: Units of small groups per shard; bounds what the placement on the Spark driver sees.
UNITS_PER_SHARD = 128
#: Weights of bytes, tokens and rows in the dot product: bytes must come out nearly equal.
WEIGHTS = (8.0, 1.0, 1.0)
_LEAST_ROOM = (-np.inf, 0.0, 0.0)


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; ``loads`` has a row per unit and a column per dimension."""
    share = np.maximum(loads.sum(0), 1) / shards
    loads = loads / share
    left, chosen = np.ones((shards, loads.shape[1])), np.empty(len(loads), np.int64)
    for unit in np.argsort(-loads.max(1), kind="stable"):
        # A shard with too many rows has no room for rows, but may still need bytes.
        chosen[unit] = best = int(np.argmax(np.maximum(left, _LEAST_ROOM) @ (loads[unit] * WEIGHTS)))
        left[best] -= loads[unit]
    return chosen


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every row's ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16.  ``slot`` numbers the rows of a
    shard from 0 without gaps.  Shards come out nearly equal in bytes.  Rows with equal
    texts share a shard unless together they exceed a shard's fair share; a single
    document larger than that stays whole.  Null texts count as
    empty, and equal rows are separate rows of one group.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.crc32(text).alias("text_crc32"),
                             (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                             F.size(word_list()).cast("long").alias("tokens")), "document-loads")
    total = rows.agg(F.sum("size")).first()[0] or 0
    small, large = total / shards / UNITS_PER_SHARD, total / shards
    # At most shards * UNITS_PER_SHARD groups can exceed `small`, so this side is bounded.
    groups = (rows.groupBy("text_key").agg(F.sum("size").alias("group_size")).where(F.col("group_size") > small)
              .withColumn("chunks", F.when(F.col("group_size") > large, F.ceil(F.col("group_size") * 4 / max(large, 1)))
                          .otherwise(1)))
    cell = F.pmod("text_key", F.lit(shards * UNITS_PER_SHARD))
    rows = (rows.join(F.broadcast(groups), "text_key", "left")
            .withColumn("unit_key", F.when(F.col("chunks").isNull(), cell).otherwise(F.col("text_key")))
            .withColumn("chunk", F.when(F.col("chunks").isNull(), F.lit(-1)).otherwise(
                F.pmod(F.xxhash64("doc_id"), "chunks")).cast("int")))
    units = (rows.groupBy("unit_key", "chunk").agg(F.sum("size"), F.sum("tokens"), F.count("*"))
             .orderBy("unit_key", "chunk").toPandas())
    loads = units.iloc[:, 2:].to_numpy(np.float64)
    units["shard"] = place(loads, shards) if len(units) else []
    counts = units.iloc[:, 4]
    units["unit_start"] = counts.groupby(units["shard"]).cumsum() - counts
    spark = docs.sparkSession
    placed = spark.createDataFrame(
        [tuple(map(int, u)) for u in units[["unit_key", "chunk", "shard", "unit_start"]].itertuples(index=False)],
        "unit_key bigint, chunk int, shard int, unit_start bigint")
    return (rows.join(F.broadcast(placed), ["unit_key", "chunk"])
            .withColumn("slot", F.col("unit_start") + F.expr(
                "row_number() over (partition by unit_key, chunk order by doc_id, text_key)") - 1)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard(read_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
