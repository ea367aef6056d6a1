"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logsieve.llm import mixing, packing, ppm, rules, sharding, simhash, sketches, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, decided_x int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: long, short, empty, null, repeated in full and in part."""
    rng = np.random.default_rng(3)
    make = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 400, n))
    passage, texts = make(70), [make(n) for n in (30, 200, 90, 5000, 25, 60)]
    texts += [texts[1], texts[1] + " end", make(40) + "\n" + passage, passage + "  " + make(30), "", None, " \n\t", "one",
              "a b " * 60, make(80) + "é x"]
    data = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "") if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    return [*data, data[2], (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_fingerprint_groups_match_all_pairs(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.fingerprint for r in found}
    assert len(found) == len(rows)
    for r in found:
        group, size = {r.fingerprint}, 0
        while size < len(group):
            size = len(group)
            group |= {p for p in prints if any(((p ^ q) & (1 << 64) - 1).bit_count() <= 3 for q in group)}
        assert r.component_id == min(x.doc_id for x in found if x.fingerprint in group and x.doc_id is not None)


def test_large_buckets_lose_no_link():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 12, 300).astype(np.int64)
    a, b = simhash.spanning_links(np.zeros(300, int), prints, 1)
    assert len(a) < 300 and (np.bitwise_count(a ^ b) <= 1).all()


def test_repeated_passages_match_brute_force(docs, rows):
    known = [(i if i is not None else 1 << 62, WORD.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for i, words in known:
        for k in range(len(words) - 49):
            key = tuple(words[k:k + 50])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, words in known:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = substrings.count_repeats(docs).collect()
    assert sorted(r[1:4] for r in found) == sorted(want)
    # Every passage is a span of whole windows that its source has, and together they are the removed words.
    windows = {i: {tuple(w[k:k + 50]) for k in range(len(w) - 49)} for i, w in known}
    texts = {(i, len(w)): w for i, w in known}
    for r in found:
        i = r.doc_id if r.doc_id not in (None, (1 << 63) - 1) else 1 << 62
        words, covered = texts[i, r.n_words], set()
        for p in r.passages:
            assert p.words >= 50 and p.source_id < i
            assert all(tuple(words[k:k + 50]) in windows[p.source_id] for k in range(p.start, p.start + p.words - 49))
            covered |= {*range(p.start, p.start + p.words)}
        assert len(covered) == r.n_removed
    # Two copies of one text, and a passage between other words: one factor each.
    assert {r.doc_id: [p.source_id for p in r.passages] for r in found if r.passages} == {6: [1], 7: [1], 9: [8]}


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix(docs).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    sources = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((sources.taken - sources.target).abs() <= 1).all()
    sizes = found.groupby("source", dropna=False)["size"].sum()
    want = plain_targets({None if s != s else s: int(n) for s, n in sizes.items()})
    for s, target in sources.target.items():
        assert math.isclose(target, want[None if s != s else s])


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Full sources are taken out one after another, until what is left suits all others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out = share * sum(sizes.values()), {}
    while len(out) < len(names):
        level = left / sum(weight[s] for s in names if s not in out)
        full = [s for s in names if s not in out and weight[s] * level > most * sizes[s]]
        out |= {s: most * sizes[s] for s in full} or {s: weight[s] * level for s in names if s not in out}
        left = share * sum(sizes.values()) - sum(out.values())
    return out


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    # Made-up texts: the sources come one after another, and each word names its source.
    rows = [(i, " ".join([s] * (5 + i % 60)), s) for i, s in enumerate("a" * 2000 + "b" * 3000 + "c" * 900)]
    rows += [(7, rows[7][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    targets = plain_targets(Counter(w for _, t, _ in rows for w in t.split()))
    words = [w for r in mixing.mixed_documents(docs, slot_words=256).collect() for w in r.text.split()]
    assert all(abs(Counter(words)[s] - t) <= 1 for s, t in targets.items())
    for at in range(0, len(words) - 20_000, 5000):
        stretch = Counter(words[at:at + 20_000])
        assert all(abs(stretch[s] / 20_000 - t / len(words)) < 0.05 for s, t in targets.items())


def test_shards_keep_equal_texts_together_and_bytes_even(spark):
    rng = np.random.default_rng(2)
    texts = [f"{i} " + "é" * int(rng.integers(0, 300)) for i in range(3000)]
    share = sum(len(t.encode()) + 16 for t in texts) // 8
    # Groups of 0.3, 0.9 and 1.6 shards.
    for part, text in ((0.3, "a" * 200), (0.9, "b" * 50), (1.6, "c" * 100)):
        texts += [text] * int(part * share / (len(text) + 16))
    texts += [None, "", None]
    found = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), shards=10).toPandas()
    assert sorted(found.doc_id) == list(range(len(texts)))
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    for r in found.itertuples():
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    loads = found.groupby("shard")["size"].sum()
    assert len(loads) == 10 and loads.max() < 1.1 * loads.mean() and loads.min() > 0.9 * loads.mean()
    found["text"] = [texts[i] or "" for i in found.doc_id]
    groups = found.groupby("text").agg(size=("size", "sum"), shards=("shard", "nunique"))
    assert (groups.shards[groups["size"] <= loads.mean()] == 1).all() and groups.shards["b" * 50] == 1


def test_packing_fills_sequences_without_gaps(spark):
    lengths = [(i, i, 0, 1 + i * 37 % 100) for i in range(500)]
    found = packing.pack(spark.createDataFrame(lengths, "doc_id bigint, row_key bigint, piece int, length bigint"),
                         most=100, partition_pieces=100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found.doc_id) == list(range(500))
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (ends - found["length"] == found.offset).all() and ends.max() <= 100
    assert found.sequence_id.nunique() <= packing.least_sequences(found["length"].to_numpy(), 100) * 1.05


def test_packed_sequences_hold_every_token(spark, docs, rows):
    encoder = packing.TextEncoder((Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text())
    end = np.array([packing.END_ID], "<u4").tobytes()
    want = [encoder.encode(t or "") + end for _, t, *_ in rows]
    found = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(map(bytes, found.ids)) == sorted(
        t[4 * a:4 * b] for t in want for a, b in packing.cuts(len(t) // 4, packing.SEQUENCE_TOKENS))
    for _, sequence in found.groupby("sequence_id"):
        whole = b"".join(sequence.ids)
        assert len(whole) <= 4 * packing.SEQUENCE_TOKENS
        assert all(whole[4 * p.offset:4 * (p.offset + p.length)] == p.ids for p in sequence.itertuples())


@pytest.mark.parametrize("text", ["", " ", "a", " a  b\n\nc ", "x" + "\n" * 300_000 + "y", " " * 300_000, " \t" * 200_000 + "z",
                                  "a b" + "\n" * 300_000 + "c d", "a" * 100_000, "7" * 50_000, "it's 12\u00a0m\u3000\u00e9 \U0001f600", "a <|endoftext|> b"])
def test_token_ids_equal_the_tokenizer_library(text):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.TextEncoder(definition).encode(text), "<u4").tolist() == want


def test_trie_probabilities_sum_to_one():
    codes = np.array([0x6162636465, 0x6162636466, 0x6262636467], np.uint64)
    orders = np.repeat(np.arange(5), 3)
    every = np.concatenate([codes & np.uint64((1 << 8 * (k + 1)) - 1) for k in range(5)])
    trie = ppm.Trie(orders, every, np.ones(15, np.int64))
    for context in (0x61626364, 0x7A7A6364, 0x7A7A7A7A):
        grams = np.array([context << 8 | b for b in range(256)], np.uint64)
        assert (10 ** trie.log10(grams)).sum() == pytest.approx(1, abs=0.02)


def test_language_model_matches_brute_force(docs, rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    lower = [[w.lower() for w in t.split()] + [None] for t in texts]
    words = Counter(w for t in lower for w in t)
    room = sum(words.values()) + len(words) + 1
    found = [r[1:] for r in ppm.score(docs, docs).collect()]
    want = [(len(t), len(t), room - len(words) - 1, sum(math.log10((words[w] + 1) / room) for w in t)) for t in lower]
    for got, expected in zip(sorted(found), sorted(want), strict=True):
        assert got[:4] == pytest.approx(expected)
    # Whether an entry is looked up in the task or joined makes no difference, also for unseen texts.
    half = docs.where("doc_id % 2 = 0")
    few, many = (sorted(r[1:] for r in ppm.score(docs, half, n, n).collect()) for n in (3, 1 << 20))
    for a, b in zip(few, many, strict=True):
        assert a == pytest.approx(b)


def test_segments_are_maximal():
    found = toxicity.segments(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))
    assert [(a, b, round(s)) for a, b, s in found] == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_sketches_of_equal_texts_are_equal(docs):
    own = sketches.sketch(docs["text"])
    found = docs.select(docs["doc_id"], own.alias("s"), sketches.resemblance(own, own).alias("r"),
                        sketches.containment(own, sketches.merge(own, own)).alias("c")).toPandas().dropna(subset="doc_id")
    by_id = {int(i): list(s) for i, s in zip(found.doc_id, found.s, strict=True)}
    assert by_id[1] == by_id[6] and by_id[1] != by_id[2] and by_id[10] == by_id[11] == []
    assert (found.r == 1).all() and (found.c == 1).all()


def test_counts_of_quality_rules(docs, rows):
    verdicts, _ = rules.judge(docs)
    got = sorted((r.n_words, r.word_chars) for r in verdicts.collect())
    assert got == sorted((len(w), sum(map(len, w))) for w in (WORD.findall(t or "") for _, t, *_ in rows))


def test_boilerplate_is_counted_by_documents(spark):
    """A three-line footer goes as a whole; a refrain and the lines of near copies stay."""
    rng = np.random.default_rng(5)
    make = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10_000, n))
    footer = "all rights reserved\nread our terms of use\nwrite to the editor"  # made up for this test
    song = "\n".join(f"{make(12)}\nand so we sing again" for _ in range(40))
    long = [make(60) for _ in range(40)]
    texts = [f"{make(40)}\n{footer}" for _ in range(15)] + [song]
    texts += ["\n".join([*long, f"printed as copy {make(1)}"]) for _ in range(15)]
    found = rules.clean_documents(spark.createDataFrame(
        [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint"))
    want = [t.removesuffix(footer) for t in texts]
    assert [r.text for r in found.orderBy("doc_id").collect()] == want


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_keep_the_columns(spark, docs, empty):
    left = docs.limit(0) if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    assert (corpus_pipeline.STAGES[-1][1](spark, left, "").count() == 0) == empty
