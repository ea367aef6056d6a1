"""Offset bitmaps: copies in any micro-batch, restarts, and the size of the state."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from logsieve.sources.stream import RECORD_SCHEMA, folder_stream
from logsieve.streaming import jobs, seen
from logsieve.streaming.runner import DRAIN, JobFolders, wait


def test_unseen_keeps_the_first_of_each_position():
    rng = np.random.default_rng(1)
    known, want = np.zeros(64, bool), set()
    for _ in range(20):
        positions = rng.integers(0, 64, 9)
        first = [i for i, p in enumerate(positions) if p not in want and p not in positions[:i]]
        assert seen.unseen(positions, known).tolist() == first
        want |= set(positions.tolist())
        assert set(np.flatnonzero(known)) == want


@pytest.fixture(scope="module")
def deliveries():
    """Invented records over several offset blocks; about a third come again, some in a later file."""
    rng = np.random.default_rng(2)
    records = [(t, int(p), int(o), f"{t}{p}{o}".encode() if o % 5 else None)
               for t in ("a", "b") for p in range(2) for o in np.unique(np.append(rng.integers(0, 200_000, 400), [65535, 65536, 131071]))]
    files = [[] for _ in range(4)]
    for r in records:
        for _ in range(1 + (rng.random() < 0.3) + (rng.random() < 0.1)):
            files[rng.integers(0, 4)].append(r)
    return records, files


def test_each_record_passes_once_over_batches_and_restarts(spark, deliveries, scratch):
    records, files = deliveries
    folders = JobFolders(f"{scratch}/job")
    sizes = []
    for i, rows in enumerate(files):
        frame = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
        # The time is one that a clock change repeats in many zones.
        frame.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_micros(1698541200000001 + kafka_offset) kafka_ts",
                         "cast(null as binary) key", "value").write.parquet(f"{scratch}/landing/{i}")
        stream = jobs.distinct_stream(folder_stream(spark, f"{scratch}/landing/*"), None)
        query = wait(jobs._start(stream, folders, DRAIN, fmt="parquet", path=folders.table("out")))
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = spark.read.schema(RECORD_SCHEMA).parquet(folders.table("out"))
    got = Counter(map(tuple, found.selectExpr("topic", "kafka_partition", "kafka_offset", "unix_micros(kafka_ts)", "value").collect()))
    assert got == Counter((t, p, o, 1698541200000001 + o, v) for t, p, o, v in records)
    # One state row for each block, not for each record.
    assert sizes[-1] == len({(t, p, o >> seen.BLOCK_BITS) for t, p, o, _ in records}) == 16


def test_topic_and_delay_still_apply(spark, deliveries, scratch):
    records, files = deliveries
    spark.createDataFrame([r for f in files for r in f], "topic string, kafka_partition int, kafka_offset bigint, value binary") \
        .selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_seconds(1) kafka_ts", "cast(null as binary) key", "value") \
        .write.parquet(f"{scratch}/landing")
    for name, delay in (("plain", None), ("delay", "1 hour")):
        stream = jobs.distinct_stream(folder_stream(spark, f"{scratch}/landing"), "a", delay)
        folders = JobFolders(f"{scratch}/{name}")
        wait(jobs._start(stream, folders, DRAIN, fmt="parquet", path=folders.table("out")))
        assert spark.read.parquet(folders.table("out")).count() == sum(r[0] == "a" for r in records)
