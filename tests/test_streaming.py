"""Streaming jobs over several micro-batches: state, restarts and replays.

The message table is cut into files in delivery order, so replayed copies
and late records arrive in later micro-batches than their originals.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute as B
from logsieve.plans import access, routing
from logsieve.sources.stream import folder_stream
from logsieve.streaming import jobs
from logsieve.streaming.runner import DRAIN, JobFolders, wait

PARTS = 4


def land(src_folder: str, landing: str, parts: range) -> None:
    t = pq.read_table(f"{src_folder}/kafka_records.parquet")
    step = -(-t.num_rows // PARTS)
    for i in parts:
        os.makedirs(f"{landing}/c{i:03d}", exist_ok=True)
        pq.write_table(t.slice(i * step, step), f"{landing}/c{i:03d}/part.parquet")


@pytest.fixture
def landed(sf01, scratch):
    landing = f"{scratch}/landing"
    land(sf01, landing, range(PARTS))
    return landing


def source(spark, landing):
    return folder_stream(spark, f"{landing}/*", max_files_per_trigger=1)


def keyed(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_copies_in_later_batches_are_dropped(spark, sf01, landed, scratch):
    out = jobs.stream_dedupe_by_offset(spark, sf01, root=f"{scratch}/d", source=source(spark, landed))
    assert out.count() == len(B.distinct(sf01))
    ids = keyed(out, ["topic", "kafka_partition", "kafka_offset"])
    assert max(ids.values()) == 1


def test_user_day_stats_stream_equals_batch(spark, sf01, landed, scratch):
    streamed = jobs.streaming_user_day_stats(spark, sf01, root=f"{scratch}/u", source=source(spark, landed))
    batch = access.user_day_request_stats(spark, sf01, target=f"{scratch}/t")
    cols = ["day", "user_name", "requests", "total_flow", "apis"]
    assert keyed(streamed, cols) == keyed(batch, cols)


def test_hourly_volume_counts_late_records_in_their_hour(spark, sf01, landed, scratch):
    out = jobs.hourly_message_volume(spark, sf01, root=f"{scratch}/h", source=source(spark, landed))
    assert sum(r.records for r in out.collect()) == len(B.distinct(sf01))


def test_windowed_rule_counts_match_rule_totals(spark, sf01, landed, scratch):
    out = jobs.windowed_rule_counts(spark, sf01, root=f"{scratch}/w", source=source(spark, landed))
    per_rule = Counter()
    for r in out.collect():
        per_rule[r.rule_id] += r.matches
    counts = {r.rule_id: r.matches for r in routing.rule_match_counts(spark, sf01).collect()}
    assert all(per_rule[k] == counts[k] for k in ("status", "ip", "age"))


def test_routing_resumes_after_stop_and_replay(spark, sf01, scratch):
    landing, folders = f"{scratch}/landing", JobFolders(f"{scratch}/job")
    rules = routing.status_ip_age_rules(spark, sf01)

    def run():
        wait(jobs.start_routing(source(spark, landing), rules, folders, DRAIN))

    land(sf01, landing, range(2))
    run()
    first = jobs.read_batches(spark, folders.table("routed"), routing.ROUTED_SCHEMA).count()
    land(sf01, landing, range(2, PARTS))
    run()
    # Forget the last commit: the next start replays that batch.
    commits = sorted(int(n) for n in os.listdir(f"{folders.checkpoint}/commits") if n.isdigit())
    os.remove(f"{folders.checkpoint}/commits/{commits[-1]}")
    crc = f"{folders.checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()
    run()
    out = jobs.read_batches(spark, folders.table("routed"), routing.ROUTED_SCHEMA)
    want = B.multiset(B.flagship(sf01))
    got = keyed(out, ["kafka_partition", "kafka_offset", "rule_id", "kafka_value"])
    assert 0 < first < sum(want.values())
    assert got == want
    quarantined = jobs.read_batches(spark, folders.table("quarantine"), jobs.QUARANTINE_SCHEMA)
    assert quarantined.count() == len(B.distinct(sf01, "api_events")) - len(B.events(sf01))


def test_bounded_dedup_state_drops_copies_within_delay(spark, sf01, landed, scratch):
    folders = JobFolders(f"{scratch}/bounded")
    rules = routing.status_ip_age_rules(spark, sf01)
    wait(jobs.start_routing(source(spark, landed), rules, folders, DRAIN, max_delay="7 days"))
    out = jobs.read_batches(spark, folders.table("routed"), routing.ROUTED_SCHEMA)
    got = keyed(out, ["kafka_partition", "kafka_offset", "rule_id", "kafka_value"])
    assert got == B.multiset(B.flagship(sf01))


def test_table_stream_reads_a_table_folder(spark, sf01, scratch):
    # The same records written as a folder of part files, as Spark writes tables.
    folder = f"{scratch}/tables"
    spark.read.parquet(f"{sf01}/kafka_records.parquet").repartition(3) \
        .write.parquet(f"{folder}/kafka_records.parquet")
    for t in ("props_files", "kv_dir_files"):
        spark.read.parquet(f"{sf01}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    got = keyed(jobs.route_status_ip_age_messages(spark, folder),
                ["kafka_partition", "kafka_offset", "rule_id", "kafka_value"])
    assert got == B.multiset(B.flagship(sf01))


def test_snapshot_keeps_newest_rows_and_later_batches(spark, sf01, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/hourly"
    land(sf01, landing, range(2))
    jobs.hourly_message_volume(spark, sf01, root=root, source=source(spark, landing))
    path = f"{root}/volume"
    upto = jobs.snapshot_latest(spark, path, jobs.HOURLY_SCHEMA, ["topic", "hour_start"])
    assert upto is not None
    land(sf01, landing, range(2, PARTS))
    out = jobs.hourly_message_volume(spark, sf01, root=root, source=source(spark, landing))
    assert sum(r.records for r in out.collect()) == len(B.distinct(sf01))
    # A second snapshot builds on the first and changes nothing visible.
    jobs.snapshot_latest(spark, path, jobs.HOURLY_SCHEMA, ["topic", "hour_start"])
    again = jobs.read_latest(spark, path, jobs.HOURLY_SCHEMA, ["topic", "hour_start"])
    assert keyed(again, ["topic", "hour_start", "records", "bytes"]) == \
        keyed(out, ["topic", "hour_start", "records", "bytes"])


def test_watermark_drops_records_after_their_window_closed(spark, scratch):
    import datetime as dt
    import pyarrow as pa
    from test_edge_cases import RECORD_SCHEMA as ARROW_RECORDS

    # Made-up events in three files.  Spark drops a record once it is older
    # than the watermark of the previous micro-batch: the third file's record
    # from 08:50 is dropped, its 10:35 record is kept.
    t0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)

    def event(i, minutes):
        ts = (t0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
        return {"topic": "api_events", "kafka_partition": 0, "kafka_offset": i, "kafka_ts": t0,
                "key": None, "value": f'{{"id":{i},"ts":"{ts}"}}'.encode()}

    landing = f"{scratch}/landing"
    files = [[event(i, m) for i, m in enumerate([0, 5, 30, 30])], [event(5, 40)],
             [event(10, -70), event(11, 35)]]
    for n, rows in enumerate(files):
        os.makedirs(f"{landing}/c{n}")
        pq.write_table(pa.Table.from_pylist(rows, ARROW_RECORDS), f"{landing}/c{n}/part.parquet")
    out = jobs.watermarked_window_counts(spark, scratch, root=f"{scratch}/job",
                                         source=source(spark, landing))
    got = {(r.window_start.hour, r.window_start.minute): r.events for r in out.collect()}
    assert got == {(10, 0): 1, (10, 5): 1, (10, 30): 2, (10, 40): 1, (10, 35): 1}
