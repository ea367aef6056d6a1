"""Alignment of two tokenizers against a plain version that compares byte ranges token by token."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsieve.llm import alignment

TEXTS = ["the cat sat", "the cat sat on the mat", None, "", " ", "  two  blanks ", "Ünïcödé 漢字 \U0001f600 é", "a\nb\n\n c\t d",
         "lower▁one eighth block", "<s> [INST] <|endoftext|> </s>", "x" * 300, "1234567 890", "the cat sat", " no　break   lines",
         "\x00 \x1c \x85 z", "don't won't it's", " lead", "trail ", "a  b" * 50]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, paths):
    """Whole texts encoded at once, tokens linked by comparing their byte ranges."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    others = [b for b in range(256) if b not in letters.values()]
    letters |= {chr(256 + i): b for i, b in enumerate(others)}
    spelled = {i: t for t, i in json.loads(Path(paths[0]).read_text())["model"]["vocab"].items()}
    found, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters.get(c, 0) for c in spelled[i]) for i in a]
        b_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b), strict=True)]
        want = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            found.append(None)
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            at, own = 0, []
            for p in parts:
                own.append((at, at := at + len(p)))
            spans.append(own)
        links = [(x, y) for x, (s, e) in zip(a, spans[0], strict=True) for y, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
        groups, edges = [], sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        for low, high in zip([0, *edges], edges, strict=False):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own, strict=True) if low <= s and e <= high)
                                   for ids, own in ((a, spans[0]), (b, spans[1]))))
        found.append((len(a), len(b), groups, links))
        holders.update(set(links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, "", 0, 0) if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), ";".join(r[2]), sum(holders[p] == best[p[0]] for p in r[3]), sum(holders[p] for p in r[3]))
            for r in found]


@pytest.mark.parametrize("common", [5, 1 << 18])
def test_alignment_matches_a_plain_version(spark, paths, common):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pair int, row int")
    found = alignment.link_support(alignment.align(docs, *paths), common).orderBy("doc_id").collect()
    want = plain(TEXTS, paths)
    assert sum(n_a > 0 for n_a, *_ in want) >= 14
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found] == want


def test_long_texts_are_aligned_in_slices():
    text = " ".join(f"w{i}  x" if i % 7 == 0 else f"w{i}" for i in range(500))
    parts = list(alignment.slices(text, 100))
    assert len(parts) > 10 and " ".join(s for p in parts for s in p) == text
    assert [s for p in parts for s in p] == list(alignment.slices(text))[0]


def test_a_worker_builds_its_aligner_once(spark, paths, scratch, monkeypatch):
    build = alignment.Aligner.__init__

    def noted(self, *files):
        os.close(tempfile.mkstemp(prefix=f"{os.getpid()}-", dir=scratch)[0])
        build(self, *files)

    monkeypatch.setattr(alignment.Aligner, "__init__", noted)
    docs = spark.range(0, 12, 1, 12).selectExpr("id AS doc_id", "'the cat sat' AS text")
    assert alignment.align(docs, *paths).where("n_a > 0").count() == 12
    workers = [name.split("-")[0] for name in os.listdir(scratch)]
    assert 0 < len(workers) == len(set(workers))


def test_no_documents_give_no_rows(spark, paths):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.link_support(alignment.align(docs, *paths)).count() == 0


def test_query_matches_a_plain_version(spark, sf01, paths):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    short = [(i, t) for i, t in texts if len(t or "") < 2000]
    docs = spark.createDataFrame(short, "doc_id bigint, text string")
    found = {r.doc_id: r for r in alignment.link_support(alignment.align(docs, *paths)).collect()}
    for (i, _), want in zip(short, plain([t for _, t in short], paths), strict=True):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, hashlib.sha256(r.groups.encode()).hexdigest(), r.n_best, r.count_sum) == (
            *want[:4], hashlib.sha256(want[4].encode()).hexdigest(), *want[5:])
