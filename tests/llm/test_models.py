"""Classifiers on separable texts, and what they do without examples."""

from __future__ import annotations

import numpy as np
import pytest

from logsieve.llm import quality, toxicity
from logsieve.llm.labelled import id_remainder

MODELS = {"quality": quality, "toxic": toxicity}


@pytest.fixture(scope="module")
def texts():
    """Clean prose, and texts with a passage of words that stand for abuse; all made up for these tests."""
    rng = np.random.default_rng(8)
    clean = lambda n: " ".join(f"word{i}" for i in rng.integers(0, 300, n))
    marked = lambda: " ".join(f"vile{i}" for i in rng.permutation(15))
    return [(i, clean(30) + (f" {marked()} " if i % 3 == 0 else " ") + clean(30), int(i % 3 == 0)) for i in range(600)]


@pytest.mark.parametrize("label", MODELS)
def test_scores_separate_held_out_texts(spark, texts, label):
    docs = spark.createDataFrame(texts, f"doc_id bigint, text string, {label} int")
    # Labels of the held-out fold are wrong on purpose: they must not be learnt.
    labels = docs.selectExpr("doc_id", f"if(pmod(crc32(cast(doc_id as string)), 5) = 0, 1 - {label}, {label}) {label}")
    module = MODELS[label]
    found = module.score(docs.drop(label), module.fit(docs.drop(label), labels)).join(docs, "doc_id").where(id_remainder(5) == 0)
    scores = [(r.score, r[label]) for r in found.collect()]
    assert len(scores) > 80
    assert min(s for s, y in scores if y) > 0.5 > max(s for s, y in scores if not y)


def test_toxic_passages_are_located(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    for r in toxicity.score(docs, toxicity.fit(docs, labels)).join(docs, "doc_id").collect():
        found = " ".join(r.text[p.start:p.end] for p in r.passages).split()
        assert sum(w.startswith("vile") for w in found) == (15 if r.toxic else 0) and len(found) <= 17 * r.toxic


@pytest.mark.parametrize("label", MODELS)
@pytest.mark.parametrize("case", ["no documents", "no labels", "other ids", "null labels", "one class"])
def test_missing_examples_give_defined_scores(spark, texts, label, case):
    docs = spark.createDataFrame([*texts[:40], (None, None, 0), (900, "", 0)], f"doc_id bigint, text string, {label} int")
    labels = docs.select("doc_id", label)
    labels = {"no documents": labels, "no labels": labels.limit(0), "other ids": labels.selectExpr("doc_id + 10000 doc_id", label),
              "null labels": labels.selectExpr("doc_id", f"cast(null as int) {label}"), "one class": labels.where(f"{label} = 0")}[case]
    docs = docs.drop(label).limit(0 if case == "no documents" else 100)
    found = [r.score for r in MODELS[label].score(docs, MODELS[label].fit(docs, labels)).collect()]
    assert len(found) == (0 if case == "no documents" else 42) and all(0 <= s <= 1 for s in found)
    if case not in ("no documents", "one class"):
        assert len(set(found)) == 1
