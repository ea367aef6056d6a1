"""Activity sessions per key, safe for hot keys.

A session is a run of a key's records in time order where no step between
consecutive records exceeds ``gap``.  Sorting all records of a key in one
task would put a hot key (a gateway can carry a third of the log) on a
single executor.  Instead:

1. cut time into buckets exactly ``gap`` long.  Two records in the same
   bucket are less than ``gap`` apart, so a bucket never splits a session;
   aggregate each (key, bucket) to first/last time, count and topics, with
   partial aggregation before the shuffle;
2. walk each key's *buckets* in order (at most span / gap rows per key,
   however many records it has) and start a session where the distance from
   the previous bucket's last record to this bucket's first exceeds ``gap``;
3. add the bucket summaries up per session.

The result is exact and independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(df: DataFrame, key: str, ts: str, gap_micros: int, label: str = "topic") -> DataFrame:
    """``key, session_start, session_end, records, <label>s`` per session."""
    us = F.unix_micros(F.col(ts))
    buckets = (df.groupBy(key, F.floor(us / F.lit(gap_micros)).alias("bucket"))
               .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                    F.count(F.lit(1)).alias("n"),
                    F.collect_set(label).alias("labels")))
    w = Window.partitionBy(key).orderBy("bucket")
    prev_last = F.lag("last_ts").over(w)
    opens = (prev_last.isNull()
             | ((F.unix_micros(F.col("first_ts")) - F.unix_micros(prev_last)) > F.lit(gap_micros)))
    numbered = (buckets.withColumn("opens", opens.cast("int"))
                .withColumn("session_no", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(key, "session_no")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("n").alias("records"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("labels")))).cast("long")
                 .alias(f"{label}s"))
            .drop("session_no"))
