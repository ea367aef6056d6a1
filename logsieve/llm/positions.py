"""Running totals over large groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_start(rows: DataFrame, group: str, part: str, order: list[str], amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all earlier rows of the same ``group``.

    Rows are ordered by ``part``, then by ``order``.  Only rows of one part are
    sorted together; the parts' own totals are small and are summed first.
    ``group`` must not be null.  ``nth`` numbers the rows of a part from 1.
    """
    totals = rows.groupBy(group, part).agg(F.sum(amount).alias("part_total"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, part, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(group, part).orderBy(*order)
    earlier = F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(offsets, [group, part])
            .withColumn("start", F.col("part_start") + F.coalesce(earlier, F.lit(0)))
            .withColumn("nth", F.row_number().over(inside)).drop("part_start"))
