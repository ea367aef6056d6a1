"""Session boundaries: a gap equal to the limit stays in the session."""

from __future__ import annotations

import datetime as dt

from logsieve.operators.sessions import sessions

T0 = dt.datetime(2026, 3, 1, 9, 59, 59, 999999)
GAP = dt.timedelta(minutes=30)
US = dt.timedelta(microseconds=1)


def test_gap_boundaries_and_equal_times(spark):
    # Made-up keys and times: "a" steps exactly one gap at a time across
    # bucket edges; "b" has one step a microsecond over the gap; "c" repeats
    # the same instant.
    rows = [("a", T0 + i * GAP, "t1") for i in range(5)]
    rows += [("b", T0, "t1"), ("b", T0 + GAP + US, "t2"), ("b", T0 + 2 * GAP + US, "t1")]
    rows += [("c", T0, "t1"), ("c", T0, "t2"), ("c", T0, "t2")]
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, topic string") \
        .selectExpr("key", "cast(ts as timestamp) as ts", "topic")
    out = sorted((r.key, r.records, r.topics) for r in
                 sessions(df, "key", "ts", int(GAP / US)).collect())
    assert out == [("a", 5, 1), ("b", 1, 1), ("b", 2, 2), ("c", 3, 2)]
