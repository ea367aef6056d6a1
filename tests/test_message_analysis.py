"""Text search, templates of unreadable messages and attempts per client against plain versions."""

from __future__ import annotations

import datetime as dt
import pickle
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import brute as B
from logsieve.operators import text_search
from logsieve.operators.templates import common_places, with_template, words
from logsieve.plans.leaks import leaked_secrets
from logsieve.plans.unreadable import unreadable_message_templates
from logsieve.sources.stream import folder_stream
from logsieve.streaming import attempts


def test_every_text_is_found_wherever_it_stands(spark):
    rng = np.random.default_rng(6)
    make = lambda n: "".join(rng.choice(list("abé\x00 "), n))
    needles = [None, "", "b", "ab" * 20, "ab" * 20 + "c", "\x00", "\U0001f600", *(make(int(n)) for n in rng.integers(1, 40, 300))]
    texts = [None, "", "b", "ab" * 30, "x" + "ab" * 20 + "c", "\U0001f600", *(make(int(n)) for n in rng.integers(0, 300, 50))]
    texts += [n for n in needles if n]
    messages = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    wanted = spark.createDataFrame([(n,) for n in needles], "needle string")
    want = Counter((i, n) for i, t in enumerate(texts) for n in set(needles) if n and t and n in t)
    for size in (1 << 20, 900):
        assert Counter(map(tuple, text_search.find_texts(messages, wanted, portion_bytes=size).collect())) == want
    assert text_search.find_texts(messages, wanted.limit(0)).count() == 0


def test_tasks_hold_no_texts_to_find(spark, monkeypatch):
    """What goes to every task has a size that doesn't follow the texts."""
    sent, send = [], spark.sparkContext.broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or send(value))
    needles = spark.range(20_000).select(F.concat(F.lit("x" * 200), "id").alias("needle"))
    messages = spark.createDataFrame([(1, "y" * 70_000 + "x" * 201 + "19999 " + "x" * 200 + "7")], "id int, text string")
    found = text_search.find_texts(messages, needles, portion_bytes=1 << 16).collect()
    assert sorted(r.needle[200:] for r in found) == ["1", "19", "199", "1999", "19999", "7"]
    assert sum(sent) < 1 << 17


def test_most_places_of_a_message_are_looked_up_once(monkeypatch):
    """Texts of many sizes cost no more than one lookup for each place where none of them begins."""
    looked_up, blocks = [], text_search.blocks

    def counted(data, longest):
        for start, stop, hashed in blocks(data, longest):
            yield start, stop, lambda at, size, hashed=hashed: looked_up.append(len(at)) or hashed(at, size)

    monkeypatch.setattr(text_search, "blocks", counted)
    no_marks = SimpleNamespace(value=bytes(1 << 12))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "text": [b"x" * 100_000, None, b"y" * 50_000]})
    found = text_search._searcher(no_marks, 15, [1, 3, 4, 9, 40, 700], ["id"])(iter([batch]))
    assert [b.num_rows for b in found] == [0]
    assert sum(looked_up) == 150_000


def test_texts_of_other_sizes_may_come_in_other_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        needles = ["q", "abc", "abcdefghij", "abcdefghij" * 9]
        wanted = spark.createDataFrame([(n,) for n in needles], "needle string")
        messages = spark.createDataFrame([(1, "abcdefghij" * 10), (2, "xyz")], "id int, text string")
        assert sorted(r.needle for r in text_search.find_texts(messages, wanted).collect()) == needles[1:]
    finally:
        spark.conf.set(name, before)


def test_leaks_name_every_field_with_the_secret(spark):
    # Made-up records and secrets.
    messages = spark.createDataFrame([("t", 0, 1, "key hunter2!"), ("t", 0, 1, "key hunter2!"), ("t", 0, 2, None), ("t", 1, 1, "Hunter2")],
                                     "topic string, kafka_partition int, kafka_offset bigint, text string")
    secrets = spark.createDataFrame([(1, 7, "a", "hunter2"), (2, 8, "b", "hunter2"), (3, 8, "c", ""), (4, 8, "d", None), (5, 9, "e", "unter")],
                                    "field_id bigint, account_id bigint, field_name string, plaintext string")
    found = sorted(map(tuple, leaked_secrets(messages, secrets).collect()))
    assert found == [("t", 0, 1, 1, 7, "a"), ("t", 0, 1, 2, 8, "b"), ("t", 0, 1, 5, 9, "e"), ("t", 1, 1, 5, 9, "e")]


def templates(texts, one_in):
    said = [[w for w in re.split(r"[ \t\r\n,:]+", t) if w] for t in texts]
    placed = Counter((i, w) for words in said for i, w in enumerate(words))
    out = []
    for words in said:
        shown = [w if placed[i, w] * one_in >= len(texts) else None for i, w in enumerate(words)]
        out.append(" ".join("*" if w is None else w for i, w in enumerate(shown) if w is not None or i == 0 or shown[i - 1] is not None))
    return out


def test_templates_keep_common_words_only(spark):
    rng = np.random.default_rng(9)
    texts = ["", " , ", *(f"user {rng.integers(99)} {rng.integers(99)}: failed, code\t{rng.choice(['a', 'b'])} {rng.random()}" for _ in range(200))]
    rows = [("x", t) for t in texts] + [("y", "user * x")]
    found = with_template(spark.createDataFrame(rows, "topic string, text string").repartition(5), "topic", one_in=4)
    assert Counter(r.template for r in found.where("topic = 'x'").collect()) == Counter(templates(texts, 4))
    assert [r.template for r in found.where("topic = 'y'").collect()] == ["user * x"]


def test_rare_words_are_not_counted_one_by_one(spark):
    """Of 40,000 words that stand once each, few are more than a number in a count."""
    ids = spark.range(0, 40_000, 1, 4)
    rows = ids.select(F.lit("x").alias("topic"), F.concat(F.lit("user "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    placed = rows.select("topic", F.posexplode(words(F.col("text"))).alias("place", "word"))
    left = common_places(placed, rows.groupBy("topic").agg(F.count("*").alias("messages")), "topic", 50)
    assert left.where("word = 'user'").count() == 40_000 and left.where("word <> 'user'").count() < 1000


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_unreadable_messages_are_counted_by_template(spark, request, folder):
    folder = request.getfixturevalue(folder)
    known = {(r["kafka_partition"], r["kafka_offset"]) for r, _, _ in B.events(folder)}
    rejected = [B.text_of(r["value"]) for r in B.distinct(folder, "api_events") if (r["kafka_partition"], r["kafka_offset"]) not in known]
    texts = [t for t in rejected if t is not None]
    found = unreadable_message_templates(spark, folder).where("topic = 'api_events'").collect()
    assert {r.template: r.records for r in found} == Counter(templates(texts, 50))


def plain_matches(rows, failures=3, seconds=600):
    """``rows``: partition, offset, time, ip, failed."""
    by_ip, out = defaultdict(list), set()
    for p, o, at, ip, failed in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        last = by_ip[ip][-failures:]
        if not failed and len(last) == failures and all(f for _, f in last) and at - last[0][0] <= dt.timedelta(seconds=seconds):
            out.add((p, o, ip, last[0][0], at))
        by_ip[ip].append((at, failed))
    return out


def test_successes_after_failures_match_a_plain_scan(spark):
    rng = np.random.default_rng(7)
    start = dt.datetime(2026, 3, 1)
    rows = [(int(i % 3), i, start + dt.timedelta(seconds=int(rng.integers(0, 40_000)) // 30 * 30), f"ip{rng.integers(0, 6)}", bool(rng.random() < 0.8))
            for i in range(3000)]
    found = attempts.successes_after_failures(spark.createDataFrame(rows, attempts.ATTEMPTS_SCHEMA))
    want = plain_matches(rows)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_late_records_and_restarts_change_nothing(spark, sf01, scratch):
    """Records arrive in four files, out of order, and the job stops after each."""
    want = {tuple(r) for r in attempts.success_after_failures(spark, sf01, failures=2, root=f"{scratch}/whole").collect()}
    records = spark.read.parquet(f"{sf01}/kafka_records.parquet")
    for part in range(4):
        records.where(f"pmod(hash(kafka_offset), 4) = {part}").write.parquet(f"{scratch}/landing/{part}")
        found = attempts.success_after_failures(spark, sf01, failures=2, root=f"{scratch}/parts",
                                                source=folder_stream(spark, f"{scratch}/landing/*")).collect()
    assert len(found) == len(want) > 3 and {tuple(r) for r in found} == want
