"""Passages repeated across documents, found by relative Lempel-Ziv parsing.

Every document is parsed against all earlier ones (those with a smaller
``doc_id``).  The reference is cut into blocks where the text itself says: a
block holds the windows that share their rarest ``ANCHOR_WORDS`` words, so equal
passages fall into equal blocks wherever they stand.  All blocks are indexed by
hash with their first document.  Where a block matches only in part, at the
boundary of a factor, the windows themselves are looked up.  Neighbouring matches
with the same source document fuse greedily into factors.  Factors are made of
whole windows, so each is long enough to count as a duplicate span.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.tables import free_name, with_text
from logsieve.llm.words import Block, blocks, distinct, ranges, running, text_bytes
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
#: Stands for a missing id.
_LAST = (1 << 63) - 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    fill = np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)
    rows = np.concatenate([values, fill]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


class Parse:
    """Windows of a block of documents, and the reference blocks they form."""

    def __init__(self, block: Block, window: int) -> None:
        sums = running(block.hashes())
        words = np.arange(len(block.start))
        ends = np.repeat(block.bounds[1:], block.counts)
        #: First word of every window, and the window's document.
        self.at = words[words + window <= ends]
        self.owner = block.owner[self.at]
        if not len(self.at):
            self.first = self.anchor = self.key = self.at
            return
        grams = words[:len(words) - ANCHOR_WORDS + 1]
        least = sliding_minimum(ranges(sums, grams, grams + ANCHOR_WORDS), window - ANCHOR_WORDS + 1)[self.at]
        new = (np.diff(least) != 0) | (np.diff(self.at) != 1) | (np.diff(self.owner) != 0)
        #: First window of every reference block.
        self.first = np.append(0, np.flatnonzero(new) + 1)
        last = np.append(self.first[1:], len(self.at)) - 1
        self.anchor = least[self.first].view(np.int64)
        self.key = ranges(sums, self.at[self.first], self.at[last] + window).view(np.int64)
        self.sums, self.window = sums, window

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Hash of each chosen window."""
        return ranges(self.sums, self.at[chosen], self.at[chosen] + self.window).view(np.int64)

    def in_blocks(self, found: np.ndarray) -> np.ndarray:
        """Windows of the reference blocks marked in ``found``."""
        return np.flatnonzero(np.repeat(found, np.diff(np.append(self.first, len(self.at)))))


def reference_blocks(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, anchor, block`` of every row, once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                parse = Parse(block, window)
                if len(parse.first):
                    owner = parse.owner[parse.first]
                    at = distinct(owner, parse.key)
                    ids = batch.column(0).take(pa.array(owner[at] + block.first))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(parse.anchor[at]), pa.array(parse.key[at])],
                                                     ["doc_id", "anchor", "block"])

    return docs.select(_known("doc_id"), text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id bigint, anchor bigint, block bigint")


def _known(column: str) -> Column:
    """Rows without an id come after all others."""
    return F.coalesce(F.col(column), F.lit(_LAST)).alias(column)


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``found``: its reference blocks and windows that an earlier document has.

    ``found`` is a sorted list of ``hash`` and ``first``, the earlier document.
    Documents without any are absent.  Hot passages are aggregated before each
    shuffle, and only one copy of a distinct block is ever looked at in detail.
    """
    indexed = saved(reference_blocks(docs, window), "reference-blocks")
    firsts = saved(indexed.groupBy("anchor", "block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")),
                   "distinct-blocks")
    known = (indexed.join(firsts.where("first < last"), ["anchor", "block"]).where("doc_id > first")
             .select("doc_id", F.col("block").alias("hash"), "first"))
    # Different blocks around one anchor can still share windows.
    partial = (firsts.groupBy("anchor").agg(F.min("block").alias("low"), F.max("block").alias("high"))
               .where("low < high").select("anchor"))
    unsure = (firsts.join(partial, "anchor").groupBy(F.col("first").alias("first_id"))
              .agg(F.sort_array(F.collect_set("block")).alias("unsure")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                parse = Parse(block, window)
                if not len(parse.first):
                    continue
                wanted = _found_at(parse.key, parse.owner[parse.first], batch.column(2), block) >= 0
                chosen = parse.in_blocks(wanted)
                owner, hashes = parse.owner[chosen], parse.windows(chosen)
                at = distinct(owner, hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[at] + block.first)), pa.array(hashes[at])], ["doc_id", "hash"])

    texts = docs.select(_known("doc_id"), text_bytes().alias("bytes"))
    windows = saved(texts.join(unsure, texts["doc_id"] == unsure["first_id"]).drop("first_id")
                    .mapInArrow(run, "doc_id bigint, hash bigint"), "boundary-windows")
    shared = (windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last"))
    found = known.union(windows.join(shared, "hash").where("doc_id > first").select("doc_id", "hash", "first"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("hash", "first"))).alias("found"))


def _found_at(values: np.ndarray, owner: np.ndarray, wanted: pa.ListArray, block: Block) -> np.ndarray:
    """Where each value stands among the items of ``wanted``, or -1 if its document's sorted list lacks it.

    ``owner`` is sorted.
    """
    items, offsets = wanted.values.to_numpy(), wanted.offsets.to_numpy()
    out = np.full(len(values), -1)
    bounds = np.searchsorted(owner, np.arange(block.docs + 1))
    for doc in range(block.docs):
        low, high = offsets[block.first + doc:block.first + doc + 2]
        if low < high:
            own = values[bounds[doc]:bounds[doc + 1]]
            at = np.minimum(low + np.searchsorted(items[low:high], own), high - 1)
            out[bounds[doc]:bounds[doc + 1]] = np.where(items[at] == own, at, -1)
    return out


def factors(block: Block, found: pa.ListArray, sources: pa.ListArray, window: int) -> tuple[np.ndarray, ...]:
    """Owner, first word, end and source document of every factor, in the order of the text.

    ``found`` and ``sources`` are each document's ``hash`` and ``first`` from
    ``repeated_passages``.  A factor goes on while the next window, too, is known
    from the same source; the next factor may overlap its last words.
    """
    parse = Parse(block, window) if found.slice(block.first, block.docs).null_count < block.docs else None
    if not parse or not len(parse.first):
        return (np.empty(0, np.int64),) * 4
    in_block = np.repeat(_found_at(parse.key, parse.owner[parse.first], found, block),
                         np.diff(np.append(parse.first, len(parse.at))))
    alone = _found_at(parse.windows(np.arange(len(parse.at))), parse.owner, found, block)
    at = np.where(in_block >= 0, in_block, alone)
    hit = np.flatnonzero(at >= 0)
    source, word, owner = sources.values.to_numpy()[at[hit]], parse.at[hit], parse.owner[hit]
    ends = np.ones(len(hit) + 1, bool)
    ends[1:-1] = (np.diff(word) != 1) | (np.diff(owner) != 0) | (np.diff(source) != 0)
    first, last = ends[:-1], ends[1:]
    if not len(hit):
        first = last = np.empty(0, bool)
    return owner[first], word[first], word[last] + window, source[first]


def _kept_texts(block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Words in the given spans per document, and each text without them (the other white space stays)."""
    steps = np.zeros(len(block.start) + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, end, -1)
    lost = np.cumsum(steps[:-1]) > 0
    data, texts = block.data.tobytes(), []
    for doc in range(block.docs):
        a, b = block.bounds[doc], block.bounds[doc + 1]
        text = data[block.offsets[doc]:block.offsets[doc + 1]]
        runs = np.flatnonzero(np.diff(lost[a:b], prepend=False, append=False))
        if len(runs):
            # A removed run reaches from its first word up to the next kept word.
            starts = np.append(block.start[a:b], block.offsets[doc + 1]) - block.offsets[doc]
            keep = [0, *starts[runs].tolist(), len(text)]
            text = b"".join(text[keep[i]:keep[i + 1]] for i in range(0, len(keep), 2))
        texts.append(text)
    return block.per_doc(lost.astype(np.int64)), texts


def _with_found(docs: DataFrame, window: int) -> tuple[DataFrame, str]:
    """``docs`` with the passages found for each, and that column's name."""
    name = free_name(docs, "found")
    found = repeated_passages(docs, window).toDF(name + "_id", name)
    return docs.join(found, F.coalesce("doc_id", F.lit(_LAST)) == F.col(name + "_id"), "left").drop(name + "_id"), name


def count_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every row's ``doc_id, n_words, n_removed, kept_sha256`` and ``passages``.

    A word is removed if a window of ``window`` words over it also starts in a
    document with a smaller ``doc_id``.  ``kept_sha256`` is taken over the
    remaining words joined by one blank.  ``passages`` lists the removed spans: number
    of the first word (from 0), words, and an earlier document that has them.  Rows with equal ids are no references
    for each other; rows without an id come after all others.  Null and short
    texts keep everything.
    """
    names = ["start", "words", "source_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                owner, start, end, source = factors(block, batch.column(2), batch.column(3), window)
                removed, texts = _kept_texts(block, start, end)
                spans = pa.StructArray.from_arrays([pa.array(start - block.bounds[owner]), pa.array(end - start),
                                                    pa.array(source)], names)
                ends = pa.array(np.searchsorted(owner, np.arange(block.docs + 1)), pa.int32())
                digests = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.docs), pa.array(block.counts), pa.array(removed),
                     pa.array(digests), pa.ListArray.from_arrays(ends, spans)],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "passages"])

    rows, found = _with_found(docs.select("doc_id", "text"), window)
    return rows.select("doc_id", text_bytes(), F.col(found)["hash"].alias("hash"),
                       F.col(found)["first"].alias("first")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, "
             "passages array<struct<start: bigint, words: bigint, source_id: bigint>>")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words that ``count_repeats`` counts as removed.

    ``n_chars`` follows the text.  A document of which nothing is left is dropped;
    one that had no words stays as it is.
    """
    rows, found = _with_found(docs, window)

    @F.pandas_udf("string")
    def kept(texts: pd.Series, hashes: pd.Series, sources: pd.Series) -> pd.Series:
        out = []
        for text, *own in zip(texts, hashes, sources, strict=True):
            found = [pa.array([x], pa.list_(pa.int64())) for x in own]
            for block in blocks(pa.array([(text or "").encode()], pa.binary())):
                _, start, end, _ = factors(block, *found, window)
                out.append(_kept_texts(block, start, end)[1][0].decode())
        return pd.Series(out)

    # Nondeterministic for the optimiser only: it would run the function once more for the filter below.
    kept = kept.asNondeterministic()
    cut = F.col(found).isNotNull()
    rows = with_text(rows, kept(F.when(cut, F.col("text")), F.col(found)["hash"], F.col(found)["first"]), cut)
    return rows.where(~cut | F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(*docs.columns)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to passages of 50 or more words from earlier documents."""
    return count_repeats(read_table(spark, tables_dir, "documents"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
