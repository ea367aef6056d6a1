"""Fingerprints, counts and edited texts recomputed one text at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from logsieve.llm import rules, simhash, sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id, in no order: odd white space, repeated lines, symbols, other alphabets, one far-off id."""
    rng = np.random.default_rng(11)
    make = lambda n: " ".join(f"W{i}" for i in rng.integers(0, 60, n))
    line = make(9)
    found = [make(50), None, "", " \t\n", "x", "É é \U0001f600 <b> & 5% $", f"{line}\n{line}\n\n\n{make(5)}\n{line} ", make(4), make(5),
             "a\u00a0b\u2003c d", "la " * 30, make(23) + "\r\n" + make(20), make(50)]
    return dict(zip([7, 3, 12, 1, 9, 4, 30, 2, 10**12, 8, 15, 5, 6], found, strict=True))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id bigint, text string, source string")


def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_take_the_majority_of_each_bit(docs, texts):
    found = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: plain_fingerprint(t or "") for i, t in texts.items()}


def test_counts_of_lines_symbols_and_repeated_words(docs, texts):
    want = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                   len(covered))
    found = rules.judge(docs)[0].collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == want


def likeness(a: str, b: str) -> float:
    """Share of common 5-word shingles; a sketch holds all shingles of texts this short."""
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := WORD.findall(t)) else set() for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def test_edited_texts_take_their_end_from_the_next_document(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in sketches.edited_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found, reverse=True) == order
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, after = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[i].near_edited == pytest.approx(likeness(text, edited))
        assert found[i].near_next == pytest.approx(likeness(text, after))


def test_next_rows_leave_other_columns_alone(docs, texts):
    other = docs.selectExpr("doc_id", "text", "doc_id place", "'a' stretch", "'b' following", "'c' head")
    found = sketches.with_next(other, ["text"])
    assert sorted(found.columns) == sorted([*other.columns, "next_text"])
    assert {(r.doc_id, r.place, r.stretch, r.following, r.head) for r in found.collect()} == {(i, i, "a", "b", "c") for i in texts}
