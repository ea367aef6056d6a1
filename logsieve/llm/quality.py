"""Quality classifier: logistic regression on hashed word n-grams.

The n-grams are taken over the words themselves and over their classes (letter
case, digits, kinds of marks, whether the word repeats the one before), so junk is
recognised by its looks even where its words are new.  Weights are learnt in one
pass by follow-the-regularised-leader updates; scoring is a sparse dot product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.labelled import id_remainder, training_documents
from logsieve.llm.words import LOWER, Block, blocks, mix, text_bytes
from logsieve.sources.tables import read_table

SLOT_BITS = 20
#: Learning rate, its smoothing, and the two penalties.
RATE, SMOOTH, L1, L2 = 0.3, 0.05, 1e-4, 1e-3
#: Each family of n-grams contributes its mean weight times this.
_SCALE = 8.0


def _byte_classes() -> np.ndarray:
    """One bit for each kind of byte."""
    kinds = np.full(256, 64, np.uint8)
    for bit, chosen in ((1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (4, b"0123456789"),
                        (8, b"#*$%&|<>"), (16, b"!?"), (32, b".,;:'\"()-"), (0, b" \t\n\x0b\f\r")):
        kinds[list(chosen)] = bit
    kinds[128:] = 128
    return kinds


_KINDS = _byte_classes()


def features(block: Block) -> list[np.ndarray]:
    """Slots of the n-grams of each family, one entry per word (0 where an n-gram would leave the document)."""
    if not len(block.start):
        return []
    words = block.hashes(LOWER)
    looks = np.bitwise_or.reduceat(_KINDS[block.data], block.start).astype(np.uint64)
    looks[1:] += np.uint64(256) * (words[1:] == words[:-1])
    left = np.repeat(block.bounds[1:], block.counts) - np.arange(len(words))
    found = []
    for family, (values, length) in enumerate(((words, 1), (words, 2), (looks, 1), (looks, 2), (looks, 3))):
        gram = np.full(len(values), family + 1, np.uint64)
        for i in range(length):
            gram[:len(values) - i] = mix(gram[:len(values) - i] * np.uint64(31) + values[i:])
        found.append(np.where(left >= length, gram >> np.uint64(64 - SLOT_BITS), 0).astype(np.int64))
    return found


def learn(examples: Iterator[tuple[int, list[np.ndarray]]]) -> np.ndarray:
    """Weights by slot (the last is the bias) from labels and n-gram slots, in the order given."""
    size = (1 << SLOT_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    weigh = lambda z, n: np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0)
    for label, families in examples:
        slots, values = [np.array([size - 1])], [np.ones(1)]
        for family in families:
            slot, count = np.unique(family, return_counts=True)
            slots.append(slot)
            values.append(count * (_SCALE / len(family)))
        at, x = np.concatenate(slots), np.concatenate(values)
        w = weigh(z[at], n[at])
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w
        n[at] += g * g
    return weigh(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> np.ndarray:
    """Learn weights from a bounded sample of labelled documents, in one task that any executor can repeat.

    Without labelled documents all weights are 0, so every text scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples() -> Iterator[tuple[int, list[np.ndarray]]]:
            for batch in batches:
                known = batch.column(1).to_numpy()
                for block in blocks(batch.column(2)):
                    found = features(block)
                    for doc in range(block.docs):
                        a, b = block.bounds[doc], block.bounds[doc + 1]
                        yield int(known[block.first + doc]), [f[a:b] for f in found] if b > a else []

        yield pa.RecordBatch.from_arrays([pa.array([learn(examples()).tobytes()])], ["weights"])

    found = training_documents(docs, labels, label).mapInArrow(run, "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else learn(iter(()))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every row: the probability of label 1.  Texts without words get the bias alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                total = np.zeros(block.docs)
                for family in features(block):
                    total += block.per_doc(weights[family].astype(np.float64))
                logit = weights[-1] + total * _SCALE / np.maximum(block.counts, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.docs),
                                                  pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(run, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
