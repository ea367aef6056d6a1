"""The latest earlier row of the same key, safe for hot keys.

Sorting all rows of a key in one task would put a hot key on one executor.
Time is cut into buckets instead: rows are sorted only inside a (key, bucket),
and each bucket's latest candidate is carried on to the buckets after it, over
at most one summary row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, candidates: DataFrame, key: str, at: str, ties: list[str],
                bucket_seconds: int = 600) -> DataFrame:
    """Add ``latest`` to ``rows``: the candidate of the same ``key`` that is last at or before ``at``.

    ``latest`` is a struct of the candidates' columns except the key, or null
    where there is none.  Among candidates of one instant the largest ``ties``
    win.  Null keys match nothing.
    """
    order = [at, *ties]
    payload = [c for c in candidates.columns if c not in (key, *order)]
    left = rows.select(key, at, F.struct(*rows.columns).alias("row"))
    right = (candidates.where(F.col(key).isNotNull())
             .select(key, at, F.struct(*order, *payload).alias("candidate")))
    bucket = F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000))
    # Rows without a key match nothing, so they can be spread over all tasks.
    spread = F.xxhash64("row.*")
    both = (left.unionByName(right, allowMissingColumns=True)
            .withColumn("bucket", F.when(F.col(key).isNull(), spread).otherwise(bucket))
            .checkpoint(eager=True))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where(F.col(key).isNotNull()).groupBy(key, "bucket").agg(F.max("candidate").alias("last"))
               .select(key, "bucket", F.max("last").over(earlier).alias("carried")))
    # The default frame ends with all rows of the same instant.
    inside = Window.partitionBy(key, "bucket").orderBy(at)
    return (both.withColumn("near", F.max("candidate").over(inside)).where(F.col("row").isNotNull())
            .join(carried, [key, "bucket"], "left")
            .select("row.*", F.coalesce("near", "carried").alias("latest")))
