"""Usage loading, request traces, lookup previews and key rotation against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute as B
from logsieve.functions.cipher import rotate_column
from logsieve.operators.latest import with_latest
from logsieve.plans import access, lookups, records, routing, secrets, traces


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def day_of(token):
    if re.fullmatch(r"[0-9]{8}", token):
        try:
            return dt.date(int(token[:4]), int(token[4:6]), int(token[6:]))
        except ValueError:
            return None
    stamp = B.parse_stamp(token)
    return stamp and stamp.date()


def test_access_usage(spark, folder, scratch):
    want, rest = [], []
    for r in B.distinct(folder, "access_log"):
        t = (B.text_of(r["value"]) or "").strip(" \t")
        t = re.split(r"[ \t]+", t)
        ok = len(t) in (4, 7) and day_of(t[0]) and re.fullmatch("[0-9]+", t[-1]) and int(t[-1]) < 2 ** 63
        if ok:
            wide = t[1:6] if len(t) == 7 else [t[1], None, None, t[2], None]
            want.append((r["kafka_partition"], r["kafka_offset"], day_of(t[0]), B.parse_stamp(t[0]), *wide, int(t[-1])))
        else:
            rest.append((r["kafka_partition"], r["kafka_offset"], r["value"]))
    assert B.multiset(access.load_access_usage(spark, folder, scratch + "/usage").collect()) == Counter(want)
    aside = spark.read.parquet(scratch + "/usage/accepted=false").select("kafka_partition", "kafka_offset", "value")
    assert Counter((p, o, v if v is None else bytes(v)) for p, o, v in aside.collect()) == Counter(rest)


def test_last_request_before_an_event(spark, folder):
    keys = {(r["kafka_partition"], r["kafka_offset"]): r["key"] for r in B.distinct(folder, "access_log")}
    requests = defaultdict(list)
    for e in B.entries(folder):
        place = (e["kafka_partition"], e["kafka_offset"])
        requests[keys[place]].append((B.micros(e["kafka_ts"]), *place, e["api"], e["user_name"]))
    want = []
    for r, _, m in B.events(folder):
        if B.string_is(m, "STATUS", "404"):
            at = B.micros(r["kafka_ts"])
            before = [q for q in requests[r["key"]] if q[0] <= at] if r["key"] is not None else []
            last = max(before, default=None)
            found = (*last[1:], (at - last[0]) // 1000) if last else (None,) * 5
            want.append((r["kafka_partition"], r["kafka_offset"], *found))
    assert B.multiset(traces.trace_404_to_last_request(spark, folder).collect()) == Counter(want)


def test_latest_candidate_across_buckets_and_ties(spark):
    row = "k string, at timestamp, n int"
    at = lambda s: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)
    rows = spark.createDataFrame([("a", at(5), 1), ("a", at(10), 2), ("a", at(99), 3), ("b", at(99), 4), (None, at(99), 5)], row)
    seen = spark.createDataFrame([("a", at(10), 1), ("a", at(10), 7), ("a", at(11), 0), (None, at(1), 9)], row)
    found = with_latest(rows, seen, "k", "at", ["n"], bucket_seconds=10).select("n", F.col("latest.n").alias("m")).collect()
    assert {(r.n, r.m) for r in found} == {(1, None), (2, 7), (3, 0), (4, None), (5, None)}


def test_lookup_preview_is_the_difference_of_both_routings(spark, folder):
    ip = B.properties(folder).get((lookups.RULES_FILE, "ip"))
    age = lookups.kv_zip_value(spark, folder, lookups.AGE_ZIP, "age")
    now, new = B.multiset(B.flagship(folder)), B.multiset(B.flagship(folder, ip=ip, age=age))
    want = [(p, o, r, c, t) for c, rows in (("lost", now - new), ("gained", new - now)) for p, o, r, t in rows]
    assert B.multiset(routing.preview_lookup_change(spark, folder).collect()) == Counter(want)
    with pytest.raises(lookups.LookupUnavailable):
        routing.preview_lookup_change(spark, folder, new_ip_path="file:/data/conf/none.properties")


def test_key_rotation(spark, folder, scratch):
    old, new = (secrets.DEMO_KEY, secrets.DEMO_IV), (secrets.NEW_DEMO_KEY, secrets.NEW_DEMO_IV)
    # A made-up ciphertext of the demonstration key.
    known = spark.createDataFrame([("8tz/RY233U1lodc0qdCWKg==",)], "c string")
    assert known.select(rotate_column(F.col("c"), *old, *new)).first()[0] == "nj4+hRJvKfOFbvjlR3i9/g=="
    stored = spark.read.parquet(f"{folder}/account_secrets.parquet").select("field_id", "stored_cipher")
    for _ in range(2):
        found = secrets.rotate_cipher_key(spark, folder, target=scratch + "/rotated")
    assert found.count() == stored.count()
    both = stored.dropDuplicates(["field_id"]).join(found.dropDuplicates(["field_id"]), "field_id")
    checked = both.select(
        "status", "stored_cipher", secrets.normalise_stored(F.col("stored_cipher")).alias("clean"), "new_cipher",
        rotate_column(F.col("new_cipher"), *new, *old).alias("back"),
        secrets.decrypt_column(F.col("stored_cipher"), *old).alias("before"),
        secrets.decrypt_column(F.col("new_cipher"), *new).alias("after")).collect()
    assert {r.status for r in checked} == {"missing", "empty", "invalid", "rotated"}
    for r in checked:
        assert r.before == r.after
        assert r.back == (r.clean if r.status in ("rotated", "empty") else None)
        assert (r.status == "missing") == (r.stored_cipher is None)
    aside = spark.read.parquet(scratch + "/rotated/status=invalid")
    assert aside.where("stored_cipher is null").isEmpty()


def test_offsets_missing_between_blocks(spark, folder):
    by_block = records.list_missing_offsets(spark, folder, block=7)
    assert B.multiset(by_block.collect()) == B.multiset(records.list_missing_offsets(spark, folder).collect())
