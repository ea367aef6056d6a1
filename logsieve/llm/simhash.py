"""Near-duplicates by SimHash fingerprints.

A fingerprint keeps one bit per hash position: whether most shingles of the
text have it set.  Similar texts differ in few bits.  To find all fingerprints
within ``max_bits`` of each other, the 64 bits are split into blocks: a pair
that differs in d bits leaves all but d blocks untouched, so it meets in the
bucket of at least one combination of equal blocks.  Pairs that meet are
verified by their Hamming distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.tables import matched, with_row_key
from logsieve.llm.words import text_bytes
from logsieve.operators.components import connected_components
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

#: Distinct fingerprints compared at once; fuller buckets are compared tile by tile.
TILE = 4096


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    count, ones = len(words) - n + 1, np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    for done in range(0, count, 1 << 16):
        size = min(1 << 16, count - done)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42, size)), np.uint64, size) \
            if size == count else np.array([xxhash.xxh64_intdigest(next(shingles), 42) for _ in range(size)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (a 64-bit number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             ["doc_id", "row_key", "fingerprint"])

    rows = with_row_key(docs, text_bytes().alias("bytes"))
    return rows.mapInArrow(run, "doc_id bigint, row_key bigint, fingerprint bigint")


def _block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks that each keep ``blocks - max_bits`` of the blocks, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of equal (sorted) ``group``.

    All pairs of a group are compared, but of the near ones only as many are
    returned as connect the same fingerprints: fewer than there are rows.
    """
    label, here, found = np.arange(len(group)), np.arange(len(group)), []
    lag = 0
    while True:
        lag += 1
        here = here[here + lag < len(group)]
        here = here[group[here + lag] == group[here]]
        if not len(here):
            break
        near = here[np.bitwise_count(prints[here] ^ prints[here + lag]) <= max_bits]
        while len(near := near[label[near] != label[near + lag]]):
            low = np.minimum(label[near], label[near + lag])
            high, first = np.unique(np.maximum(label[near], label[near + lag]), return_index=True)
            found.append((near[first], near[first] + lag))
            onto = np.arange(len(group))
            onto[high] = low[first]
            while not np.array_equal(onto, onto[onto]):
                onto = onto[onto]
            label = onto[label]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return prints[a], prints[b]


def near_links(prints: DataFrame, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    A bucket with more than ``TILE`` fingerprints is dealt into tiles, and every
    pair of tiles becomes a group of its own: no task holds a whole large
    bucket, and no pair is left out.
    """
    masks = _block_masks(max_bits, blocks)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
        for i, m in enumerate(masks)])).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (keyed.join(shared, "bucket").withColumn("tiles", tiles).withColumn("own", own)
             .select("bucket.*", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
             .select("mask", "kept", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))
    key = ["mask", "kept", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 5), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[0, (rows[1:, :4] != rows[:-1, :4]).any(1)]
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in spanning_links(np.cumsum(new), rows[:, 4], max_bits)], ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64)
                                                          for c in batch.columns])])
            new = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(1))
            if len(new):
                yield links(held[:new[-1] + 1])
                held = held[new[-1] + 1:]
        if len(held):
            yield links(held)

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row's ``doc_id, row_key, fingerprint`` and its group's first document.

    Two documents belong together if a chain of fingerprints, each at most
    ``max_bits`` from the next, leads from one to the other.  ``component_id``
    is the smallest ``doc_id`` of the group and ``component_key`` that row's
    ``row_key`` (the smallest where ids repeat); null ids come last.  Texts
    without words share fingerprint 0 and are grouped like any other.
    """
    rows = saved(fingerprints(docs, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")
    prints = saved(rows.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    prints = (prints.join(roots.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = prints.groupBy("root").agg(F.min("first").alias("component"))
    groups = prints.select("fingerprint", "root").join(firsts, "root").drop("root")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "row_key", "fingerprint", F.col("component.doc_id").alias("component_id"),
        F.col("component.row_key").alias("component_key"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: its smallest ``doc_id`` (of equal rows, any one)."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("row_key") == F.col("component_key"))
    kept = saved(found.where(first).groupBy("doc_id", "row_key").agg(F.count("*").alias("rows")), "kept-documents")
    out = matched(docs, kept.drop("rows"), "left_semi")
    # Texts are moved a second time only if some of these rows do repeat.
    return out if kept.where("rows > 1").isEmpty() else out.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document: 3-word shingles, up to 3 differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
