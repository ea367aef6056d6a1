"""Comparison of sources against a plain version in Python integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logsieve.llm import divergence
from logsieve.llm.words import LOWER, span_hashes

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain(rows, least, top=50):
    """``rows`` are texts with language and source."""
    rows = [(t or "", x or "", s or "") for t, x, s in rows]
    terms = [[w.translate(UPPER) for w in TERM.findall(t)] for t, _, _ in rows]
    holders = Counter((x, w) for found, (_, x, _) in zip(terms, rows, strict=True) for w in set(found))
    kept, counts = defaultdict(set), defaultdict(Counter)
    for (lang, term), n in holders.items():
        if n >= least:
            kept[lang].add(term)
    for found, (_, lang, source) in zip(terms, rows, strict=True):
        for group in ((lang, source), (lang, None)):
            counts[group].update(w for w in found if w in kept[lang])
    shares = {}
    for (lang, source), own in counts.items():
        room = sum(own.values()) + 5 * len(kept[lang])
        shares[lang, source] = {w: 1 + 10**9 * (own[w] + 5) // room for w in kept[lang]}
    out = set()
    for (lang, source), own in shares.items():
        if source is None:
            continue
        pairs = [(s, sum(abs(own[w] - other[w]) for w in own)) for (x, s), other in shares.items() if x == lang and s not in (None, source)]
        above = [(w, own[w] - shares[lang, None][w]) for w in own if counts[lang, source][w] and own[w] > shares[lang, None][w]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", above, top)):
            found.sort(key=lambda f: (-f[1], f[0].encode()))
            out |= {(lang, source, part, *f, i) for i, f in enumerate(found[:most], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("Éa", "B", "cd", "ß") for b in "abcdefghijklmnopqrstuvwxyz"]
    texts = [(" 3,".join(rng.choice(words, int(rng.integers(0, 60)))), str(rng.choice(["en", "de"])), str(rng.choice(list("stuv"))))
             for _ in range(200)]
    return [*texts, (None, "en", None), ("ba ba", None, "s"), ("12 34", "xx", "s"), ("", "xx", "t"), texts[0]]


def frame(spark, rows):
    return spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)],
                                 "doc_id bigint, text string, lang string, source string, term string, bucket int")


def test_divergence_matches_a_plain_version(spark, rows):
    found = divergence.audit(frame(spark, rows), least_docs=5, top=7)
    want = plain(rows, 5, 7)
    assert set(map(tuple, found.collect())) == want and len(want) > 60


def test_small_shards_and_few_counters_change_nothing(spark, rows):
    docs = frame(spark, rows).selectExpr("coalesce(lang, '') lang", "coalesce(source, '') source", "cast(coalesce(text, '') as binary) bytes")
    kept = divergence.frequent_terms(docs, 5)
    usual = sorted(map(tuple, divergence.count_terms(docs, kept).collect()))
    assert usual and sorted(map(tuple, divergence.count_terms(docs, kept, shard_terms=9, round_shards=2).collect())) == usual
    counters = divergence.Counters(10, 25)
    for group in ("a", "b"):
        counters.add(group, np.array([1, 1, 3]))
    assert counters.full("c") and not counters.full("a") and counters.groups["a"].tolist() == [0, 2, 0, 1, 0, 0, 0, 0, 0, 0]


def test_long_documents_are_cut_between_terms():
    import pyarrow as pa

    text = b"one two3threefour " * 50 + b"x" * 400
    blocks = list(divergence.portions(pa.array([b"a b", text, b""]), 64))
    found = [bytes(b.data[s:e]) for b in blocks for s, e in zip(b.start, b.end, strict=True)]
    assert found == [b"a", b"b"] + [b"one", b"two", b"threefour"] * 50 + [b"x" * 400]


def test_perfect_hash_numbers_terms_without_gaps():
    known = [f"t{i}".encode() for i in range(5000)]
    asked = known + [f"u{i}".encode() for i in range(5000)]

    def spans(terms):
        end = np.cumsum([len(t) for t in terms])
        return np.frombuffer(b"".join(terms), np.uint8), np.append(0, end[:-1]), end

    made = divergence.PerfectHash.build(known, span_hashes(*spans(known), LOWER))
    found = made.find(span_hashes(*spans(asked), LOWER), *spans(asked))
    assert sorted(found[:5000]) == list(range(5000)) and (found[5000:] == -1).all()
    assert [t.encode() for t in made.terms(found[:5000]).to_pylist()] == known
    # An equal hash doesn't make an equal term.
    data, start, end = spans([b"zz"])
    assert made.find(span_hashes(*spans([b"t1"]), LOWER), data, start, end).tolist() == [-1]


def test_shares_do_not_overflow():
    big = 9_000_000_000_000
    assert divergence.share(np.array([big - 7, 5]), np.array([big, big])).tolist() == [1 + 10**9 * (big - 7) // big, 1 + 5 * 10**9 // big]


def test_terms_with_equal_hashes_are_parted(spark, monkeypatch):
    def weak(data, start, end, table):
        """Tells terms apart only once the byte values have changed."""
        return span_hashes(data, start, end, table) * np.uint64(table[0] > 0)

    monkeypatch.setattr(divergence, "span_hashes", weak)
    made, table = divergence.hashed(spark.createDataFrame([("a",), ("b",)], "term string"), 1)
    assert made.count() == 1 and (table == LOWER ^ 1).all()


def test_no_documents_give_no_rows(spark):
    assert divergence.audit(frame(spark, [("x", "en", "s")]).limit(0)).count() == 0
