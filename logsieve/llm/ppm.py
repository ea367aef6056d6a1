"""Language-model scores by prediction by partial matching (PPM).

Training counts every byte with its up to four preceding bytes over all training
texts.  To predict a byte, the model looks for it after the longest context it
knows; each miss costs an escape and moves on to the next shorter context, where
the bytes already ruled out no longer take part (symbol exclusion).  The code
length of a text is the sum over its bytes and one end mark.  The trie grows with
the corpus and is never in one place: tasks look up the most frequent grams, and
the rest meet their branch of the trie in a join.

Beside it stands a unigram word model with add-one smoothing over exact counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.labelled import id_remainder
from logsieve.llm.words import LOWER, Block, blocks, text_bytes
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

ORDER = 4
#: Kinds of counts.
WORDS, GRAMS = 0, 1
#: Entries sent to every task, most frequent first; all others are joined.
COMMON_WORDS, COMMON_GRAMS = 1 << 18, 1 << 20
#: Distinct grams in one part of the trie, about.
PART_GRAMS = 1 << 18
_END_WORD = np.uint64(0)


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the four before it as one number, and its document.

    Zero bytes stand before a text's start, and one after its end as the end mark.
    """
    lengths = np.diff(block.offsets)
    starts = block.offsets[:-1] + np.arange(block.docs) * (ORDER + 1)
    padded = np.zeros(len(block.data) + block.docs * (ORDER + 1), np.uint8)
    owner = np.repeat(np.arange(block.docs), lengths)
    padded[np.arange(len(block.data)) + owner * (ORDER + 1) + ORDER] = block.data
    codes = np.zeros(max(len(padded) - ORDER, 0), np.uint64)
    for i in range(ORDER + 1):
        codes = codes << np.uint64(8) | padded[i:i + len(codes)]
    owner = np.repeat(np.arange(block.docs), lengths + 1)
    return codes[np.arange(len(owner)) + owner * ORDER] if len(starts) else codes, owner


def _summed(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their total counts."""
    if counts is None:
        values = np.sort(values)
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[:len(values)]
        return values[first], np.diff(np.append(first, len(values)))
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[:len(values)]
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def count_corpus(docs: DataFrame) -> DataFrame:
    """``kind, code, count`` over all texts: words (0), end marks of texts among them, and byte grams (1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: tuple[list, list] = ([], [])
            for block in blocks(batch.column(0)):
                words = np.append(block.hashes(LOWER), np.full(block.docs, _END_WORD))
                parts[0].append(_summed(words))
                parts[1].append(_summed(grams(block)[0]))
            for kind, found in enumerate(parts):
                if found:
                    codes, counts = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), kind, np.int32)),
                                                      pa.array(codes.view(np.int64)), pa.array(counts)],
                                                     ["kind", "code", "count"])

    return (docs.select(text_bytes().alias("bytes")).mapInArrow(run, "kind int, code bigint, count bigint")
            .groupBy("kind", "code").agg(F.sum("count").alias("count")))


class Lookup:
    """A hash table from 64-bit codes to rows of numbers, queried by whole arrays."""

    def __init__(self, codes: np.ndarray, *values: np.ndarray) -> None:
        self.shift = np.uint64(64 - max((2 * len(codes) - 1).bit_length(), 1))
        size = 1 << (64 - int(self.shift))
        self.codes = np.zeros(size, np.uint64)  # code + 1; 0 is free
        row = np.zeros(size, np.int64)
        left, at = np.arange(len(codes)), self._slot(codes)
        while len(left):
            free = self.codes[at] == 0
            row[at[free]] = left[free]
            won = free & (row[at] == left)
            self.codes[at[won]] = codes[left[won]] + np.uint64(1)
            left, at = left[~won], (at[~won] + 1) % size
        self.values = [np.concatenate([v, np.zeros(1, v.dtype)])[row] if len(codes) else np.zeros(size, v.dtype)
                       for v in values]

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Slot of each code, or -1."""
        at, wanted = self._slot(codes), codes + np.uint64(1)
        seen = self.codes[at]
        at[seen == 0] = -1
        left = np.flatnonzero((seen != wanted) & (seen != 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.codes)
            seen = self.codes[at[left]]
            at[left[seen == 0]] = -1
            left = left[(seen != wanted[left]) & (seen != 0)]
        return at


class Trie:
    """Counts of bytes after contexts of 0 to ``ORDER`` bytes."""

    def __init__(self, orders: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> None:
        self.symbols, self.contexts = [], []
        shorter: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0))
        for order in range(ORDER + 1):
            own = np.flatnonzero(orders == order)
            own = own[np.argsort(codes[own])]
            code, count = codes[own], counts[own].astype(np.float64)
            context, first = np.unique(code >> np.uint64(8), return_index=True)
            sums = lambda x, first=first: np.add.reduceat(x, first) if len(first) else np.empty(0)
            # What the next shorter context counts for the same bytes: ruled out after an escape.
            same = np.zeros(len(code))
            if order:
                at = np.searchsorted(shorter[0], code & np.uint64((1 << 8 * order) - 1))
                same = shorter[1][at]
            total, kinds = sums(count), sums(np.ones(len(code)))
            self.contexts.append(Lookup(context, total, kinds, sums(same)))
            if order == ORDER:  # nothing is ruled out yet: the probability is final
                count = np.log10(count / np.repeat(total + kinds, kinds.astype(np.int64)))
            self.symbols.append(Lookup(code, count))
            shorter = (code, count)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte after the others."""
        out = np.zeros(len(codes))
        at = self.symbols[ORDER].find(codes)
        out[at >= 0] = self.symbols[ORDER].values[0][at[at >= 0]]
        left = np.flatnonzero(at < 0)
        gone_count, gone_kinds = np.zeros(len(left)), np.zeros(len(left))
        for order in range(ORDER, -1, -1):
            code = codes[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            context = self.contexts[order].find(code >> np.uint64(8))
            total, kinds, same = (np.where(context >= 0, v[context], 0) for v in self.contexts[order].values)
            room, choices = total - gone_count, kinds - gone_kinds
            known = np.full(len(left), -1) if order == ORDER else self.symbols[order].find(code)
            hit = known >= 0
            out[left[hit]] += np.log10(self.symbols[order].values[0][known[hit]] / (room + choices)[hit])
            escape = ~hit & (room > 0)
            out[left[escape]] += np.log10(choices[escape] / (room + choices)[escape])
            seen = context >= 0
            gone_count, gone_kinds = np.where(seen, same, 0)[~hit], np.where(seen, kinds, 0)[~hit]
            left = left[~hit]
        out[left] -= np.log10(np.maximum(256 - gone_kinds, 1))
        return out


def gram_logs(trained: DataFrame, wanted: DataFrame) -> DataFrame:
    """``code, log``: for every wanted gram the log10 probability of its last byte after the others.

    The trie is split by the two bytes before the predicted one, so every task
    has whole branches from order 2 on.  The shorter orders, at most 65,792
    nodes, go to all tasks.
    """
    pairs = (trained.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("count").alias("count"))
             .toArrow())
    codes, counts = pairs["code"].to_numpy().astype(np.uint64), pairs["count"].to_numpy()
    short = [_summed(codes & np.uint64(0xFF), counts), _summed(codes, counts)]
    parts = 1 + trained.count() // PART_GRAMS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        codes, counts = rows["code"].to_numpy().astype(np.uint64), rows["count"].to_numpy()
        seen = counts > 0
        nodes = [*short, *(_summed(codes[seen] & np.uint64((1 << 8 * (order + 1)) - 1), counts[seen])
                           for order in range(2, ORDER + 1))]
        trie = Trie(np.repeat(np.arange(ORDER + 1), [len(c) for c, _ in nodes]), *map(np.concatenate, zip(*nodes, strict=True)))
        asked = codes[~seen]
        return pd.DataFrame({"code": asked.astype(np.int64), "log": trie.log10(asked)})

    branch = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    return (trained.select("code", "count").union(wanted.select("code", F.lit(0).cast("long")))
            .groupBy(F.pmod(F.xxhash64(branch), F.lit(parts)).alias("part")).applyInPandas(run, "code bigint, log double"))


def _most_frequent(counted: DataFrame, log: Column, most: int) -> Lookup:
    """The ``log`` of the ``most`` most frequent codes, for every task."""
    found = counted.withColumn("log", log).orderBy(F.desc("count"), "code").limit(most).select("code", "log").toArrow()
    return Lookup(found["code"].to_numpy().astype(np.int64).view(np.uint64), found["log"].to_numpy().astype(np.float64))


def _per_document(doc: np.ndarray, codes: np.ndarray, kind: int) -> tuple[np.ndarray, ...]:
    """Document, kind, code and number of each distinct code of a document; ``doc`` is sorted."""
    order = np.lexsort((codes, doc))
    doc, codes = doc[order], codes[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])))[:len(codes)]
    return doc[first], np.full(len(first), kind), codes[first].view(np.int64), np.diff(np.append(first, len(codes)))


def score(docs: DataFrame, training: DataFrame, common_words: int = COMMON_WORDS, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """Score every row of ``docs`` by models of all texts in ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, the
    scores as log10 probabilities.  A null text is an empty one: just its end.
    Without training texts every byte is equally likely.  ``common_words`` and
    ``common_grams`` say how many entries are looked up inside the tasks; all
    others are joined, with the same result.
    """
    counted = saved(count_corpus(training), "corpus-counts")
    words, trained = (counted.where(F.col("kind") == kind).select("code", "count") for kind in (WORDS, GRAMS))
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    after = Window.partitionBy(F.shiftright("code", 8))
    word_log = F.log10(F.col("count") + 1)
    gram_log = F.log10(F.col("count") / (F.sum("count").over(after) + F.count("*").over(after)))
    tables = [_most_frequent(words, word_log, common_words), _most_frequent(trained, gram_log, common_grams)]
    names = ["doc_id", "n_tokens", "n_known", "known_log", "score", "others"]
    other = pa.struct([("kind", pa.int32()), ("code", pa.int64()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                ends = np.arange(block.docs)
                codes = [np.append(block.hashes(LOWER), np.full(block.docs, _END_WORD)), grams(block)[0]]
                owners = [np.append(block.owner, ends), np.repeat(ends, np.diff(block.offsets) + 1)]
                found, logs, others = [], [], []
                for kind in (WORDS, GRAMS):
                    at = tables[kind].find(codes[kind])
                    hit, owner = at >= 0, owners[kind]
                    found.append(np.bincount(owner[hit], minlength=block.docs))
                    logs.append(np.bincount(owner[hit], weights=tables[kind].values[0][at[hit]], minlength=block.docs)
                                .astype(np.float64))
                    others.append(_per_document(owner[~hit], codes[kind][~hit], kind))
                doc, *columns = (np.concatenate(c) for c in zip(*others, strict=True))
                order = np.argsort(doc, kind="stable")
                rest = pa.StructArray.from_arrays(
                    [pa.array(c[order], f.type) for c, f in zip(columns, other, strict=True)], fields=list(other))
                bounds = np.searchsorted(doc[order], np.arange(block.docs + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.docs), pa.array(block.counts + 1), pa.array(found[WORDS]),
                     pa.array(logs[WORDS]), pa.array(logs[GRAMS]), pa.ListArray.from_arrays(bounds, rest)], names)

    rows = saved(docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_known bigint, known_log double, score double, "
             "others array<struct<kind: int, code: bigint, times: bigint>>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    others = rows.select("row", F.inline("others"))
    wanted = others.where(F.col("kind") == GRAMS).select("code").distinct()
    known = (words.select(F.lit(WORDS).alias("kind"), "code", word_log.alias("log"))
             .union(gram_logs(trained, wanted).select(F.lit(GRAMS), "code", "log")))
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    more = others.join(known, ["kind", "code"]).groupBy("row").agg(
        of(WORDS, F.col("times")).alias("more_known"), of(WORDS, F.col("times") * F.col("log")).alias("more_log"),
        of(GRAMS, F.col("times") * F.col("log")).alias("more_score"))
    total = lambda own, rest: F.col(own) + F.coalesce(rest, F.lit(0))
    return rows.drop("others").join(more, "row", "left").select(
        "doc_id", "n_tokens", total("n_known", "more_known").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (total("known_log", "more_log") - F.col("n_tokens") * F.lit(float(np.log10(int(tokens) + int(distinct) + 1))))
        .alias("base_score"), total("score", "more_score").alias("score"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models of the documents outside fold 2 of 7."""
    docs = read_table(spark, tables_dir, "documents")
    found = score(docs, docs.where(id_remainder(7) != 2))
    return found.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
