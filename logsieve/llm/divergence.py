"""How the sources of each language differ in the words they use.

A first pass finds the terms that enough documents of a language have.  Minimal
perfect hashes number these terms without gaps, shard by shard; each keeps its
terms, so that others are told apart exactly.  A second pass over the texts
counts every source's terms in dense arrays.  Smoothed shares of the counts, in
whole billionths, are then compared between sources and with the language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.words import LOWER, Block, blocks, mix, span_hashes, text_bytes
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

#: Terms are runs of letters; bytes of other scripts count as letters.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Terms of a shard, and shards sent to the tasks at once: what the Spark driver and a task hold of the vocabulary.
SHARD_TERMS, ROUND_SHARDS = 1 << 16, 16
#: Counters a task holds before it hands its counts on.
_CELLS = 1 << 25
#: Bytes of text worked on at once, and bytes whose terms are counted together.
_PORTION_BYTES, _COUNTED_BYTES = 1 << 18, 1 << 21
#: Terms compared together.
_BUCKET_TERMS = 512


def portions(texts: pa.Array, most: int = _PORTION_BYTES) -> Iterator[Block]:
    """Blocks of documents; a document longer than ``most`` bytes comes in several, cut between terms."""
    for block in blocks(texts, most, BETWEEN):
        if len(block.data) <= most:
            yield block
            continue
        at = 0
        while at < len(block.start):
            last = max(at + 1, int(np.searchsorted(block.end, block.start[at] + most, "right")))
            low, high = block.start[at], block.end[last - 1]
            yield Block(block.first, block.data[low:high], np.array([0, high - low]), BETWEEN)
            at = last


def _terms(block: Block) -> pa.Array:
    """The block's terms in lower case."""
    ends = np.append(0, np.cumsum(block.end - block.start)).astype(np.int32)
    return pa.StringArray.from_buffers(len(block.start), pa.py_buffer(ends),
                                       pa.py_buffer(LOWER[block.data[~BETWEEN[block.data]]]))


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term`` of the terms that at least ``least`` documents of a language have."""
    def counted(langs: pa.Array, parts: list[pa.Table]) -> list[pa.RecordBatch]:
        rows = pa.concat_tables(parts).group_by(["row", "term"], use_threads=False).aggregate([])
        return (pa.table({"lang": pa.chunked_array([langs]).take(rows["row"]), "term": rows["term"]})
                .group_by(["lang", "term"], use_threads=False).aggregate([([], "count_all")])
                .rename_columns(["lang", "term", "docs"]).combine_chunks().to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held, last = [], 0, -1
            for block in portions(batch.column("bytes")):
                # Parts of a long document are put together before its terms are counted.
                if held > _COUNTED_BYTES and block.first > last:
                    yield from counted(batch.column("lang"), found)
                    found, held = [], 0
                found.append(pa.table({"row": block.first + block.owner, "term": _terms(block)})
                             .group_by(["row", "term"], use_threads=False).aggregate([]))
                held, last = held + len(block.data), block.first + block.docs - 1
            if found:
                yield from counted(batch.column("lang"), found)
            found = None
            pa.default_memory_pool().release_unused()

    return (docs.select("lang", "bytes").mapInArrow(run, "lang string, term string, docs bigint")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term"))


@dataclass
class PerfectHash:
    """Numbers a fixed set of terms from 0 without gaps.

    Each level is a bitmap in which terms hashed to a place of their own set it; the
    others go on to the next level.  A term's number is the count of bits before its own.
    """

    bits: np.ndarray
    before: np.ndarray
    sizes: list[int]
    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def build(cls, terms: list[bytes], hashes: np.ndarray) -> PerfectHash:
        """``hashes`` must be distinct."""
        levels, left = [], hashes
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = cls._place(left, len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").view(np.uint64)
        before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))
        made = cls(bits, before, [len(x) for x in levels], np.empty(0, np.uint8), np.zeros(1, np.int64))
        ordered = [terms[i] for i in np.argsort(made._number(hashes))]
        made.data = np.frombuffer(b"".join(ordered), np.uint8)
        made.ends = np.append(0, np.cumsum([len(t) for t in ordered], dtype=np.int64))
        return made

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return mix(hashes + np.uint64(level + 1)) % np.uint64(size)

    def _number(self, hashes: np.ndarray) -> np.ndarray:
        """The number each hash leads to; -1 where no bit is set."""
        out, left, start = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            at = self._place(hashes[left], level, size) + np.uint64(start)
            word, bit = self.bits[at >> np.uint64(6)], np.uint64(1) << (at & np.uint64(63))
            hit = word & bit != 0
            out[left[hit]] = self.before[(at >> np.uint64(6))[hit]] + np.bitwise_count(word & (bit - np.uint64(1)))[hit]
            left, start = left[~hit], start + size
        return out

    def find(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of each byte span, or -1 if it isn't one of the terms, as the stored terms tell."""
        out = self._number(hashes)
        out[out >= 0] = np.where((end - start)[out >= 0] == np.diff(self.ends)[out[out >= 0]], out[out >= 0], -1)
        rows = np.flatnonzero(out >= 0)
        length = (end - start)[rows]
        first = np.cumsum(length) - length
        step = np.arange(length.sum()) - np.repeat(first, length)
        same = data[step + np.repeat(start[rows], length)] == self.data[step + np.repeat(self.ends[out[rows]], length)]
        if len(rows):
            out[rows[~np.logical_and.reduceat(same, first)]] = -1
        return out

    def terms(self, numbers: np.ndarray) -> pa.Array:
        """The terms with these numbers."""
        return pa.StringArray.from_buffers(len(self.ends) - 1, pa.py_buffer(self.ends.astype(np.int32)),
                                           pa.py_buffer(self.data)).take(pa.array(numbers))


def hashed(terms: DataFrame, shards: int) -> tuple[DataFrame, np.ndarray]:
    """A table of perfect hashes, one for each shard of ``terms``, and the byte table their hashing uses."""
    def keys(table: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = [t.encode() for t in batch.column(0).to_pylist()]
                end = np.cumsum([len(t) for t in known], dtype=np.int64)
                start = np.append(0, end[:-1])[:len(end)]
                hashes = span_hashes(np.frombuffer(b"".join(known), np.uint8), start, end, table)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes.view(np.int64)),
                                                  pa.array(shard_of(hashes, shards))], ["term", "hash", "shard"])
        return run

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        twins = len(np.unique(hashes)) < len(hashes)
        made = b"" if twins else cloudpickle.dumps(vars(PerfectHash.build([t.encode() for t in rows["term"]], hashes)))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "twins": [twins], "hashed": [made]})

    for attempt in count():
        # Two terms with one hash can't be numbered; other byte values then part them.
        table = LOWER ^ np.uint8(attempt)
        made = saved(terms.mapInArrow(keys(table), "term string, hash bigint, shard bigint").groupBy("shard")
                     .applyInPandas(build, "shard bigint, twins boolean, hashed binary"), "perfect-hashes")
        if made.where("twins").isEmpty():
            return made, table


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard a hash belongs to."""
    return ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


class Counters:
    """Dense counts of numbered terms for the groups seen, within a bounded number of cells."""

    def __init__(self, terms: int, cells: int) -> None:
        self.terms, self.room = terms, max(1, cells // max(terms, 1))
        self.groups: dict[tuple[str, str], np.ndarray] = {}
        self.added = 0

    def full(self, group: tuple[str, str]) -> bool:
        """Whether the counts must be handed on first: no room for the group, or counters that could overflow."""
        return group not in self.groups and len(self.groups) >= self.room or self.added > 1 << 31

    def clear(self) -> None:
        self.groups.clear()
        self.added = 0

    def add(self, group: tuple[str, str], numbers: np.ndarray) -> None:
        np.add.at(self.groups.setdefault(group, np.zeros(self.terms, np.uint32)), numbers, np.uint32(1))
        self.added += len(numbers)


def recount(docs: DataFrame, hashes: dict[int, PerfectHash], shards: int, table: np.ndarray, cells: int = _CELLS) -> DataFrame:
    """``lang, source, term, count`` of the terms that ``hashes`` number, possibly in several rows each."""
    shared = docs.sparkSession.sparkContext.broadcast({k: vars(v) for k, v in hashes.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {k: PerfectHash(**v) for k, v in shared.value.items()}
        sizes = [len(x.ends) - 1 for x in known.values()]
        starts = dict(zip(known, np.cumsum([0, *sizes[:-1]]).tolist(), strict=True))
        counters = Counters(sum(sizes), cells)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in counters.groups.items():
                for shard, hashed in known.items():
                    own = counts[starts[shard]:starts[shard] + len(hashed.ends) - 1]
                    at = np.flatnonzero(own)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(at)), pa.repeat(source, len(at)), hashed.terms(at),
                         pa.array(own[at].astype(np.int64))], ["lang", "source", "term", "count"])
            counters.clear()

        for batch in batches:
            groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
            for block in portions(batch.column("bytes")):
                keys = block.hashes(table)
                shard, numbers = shard_of(keys, shards), np.full(len(keys), -1)
                for k, hashed in known.items():
                    at = np.flatnonzero(shard == k)
                    found = hashed.find(keys[at], LOWER[block.data], block.start[at], block.end[at])
                    numbers[at] = np.where(found >= 0, found + starts[k], -1)
                own = groups[block.first:block.first + block.docs]
                kinds = {g: i for i, g in enumerate(dict.fromkeys(own))}
                kind = np.repeat([kinds[g] for g in own], block.counts)[numbers >= 0]
                numbers = numbers[numbers >= 0][np.argsort(kind, kind="stable")]
                cuts = np.append(0, np.cumsum(np.bincount(kind, minlength=len(kinds))))
                for group, i in kinds.items():
                    if counters.full(group):
                        yield from counted()
                    counters.add(group, numbers[cuts[i]:cuts[i + 1]])
            pa.default_memory_pool().release_unused()
        yield from counted()

    return docs.select("lang", "source", "bytes").mapInArrow(run, "lang string, source string, term string, count bigint")


def count_terms(docs: DataFrame, kept: DataFrame, shard_terms: int = SHARD_TERMS,
                round_shards: int = ROUND_SHARDS) -> DataFrame:
    """``lang, source, term, count``: occurrences of every kept term of the language, where there are any.

    Tasks get the perfect hashes of at most ``round_shards`` shards at a time; a
    larger vocabulary takes further passes over the texts.
    """
    terms = saved(kept.select("term").distinct(), "terms")
    shards = 1 + terms.count() // shard_terms
    made, table = hashed(terms, shards)
    found = None
    for first in range(0, shards, round_shards):
        rows = made.where(F.col("shard").between(first, first + round_shards - 1)).collect()
        part = saved(recount(docs, {r.shard: PerfectHash(**cloudpickle.loads(bytes(r.hashed))) for r in rows}, shards, table)
                     .groupBy("lang", "source", "term").agg(F.sum("count").alias("count")), "term-counts")
        found = part if found is None else found.union(part)
    return found.join(kept, ["lang", "term"])


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * counts / total)``, three digits at a time so that no product overflows."""
    out = np.zeros(np.broadcast(counts, total).shape, np.int64)
    left = counts
    for _ in range(3):
        out, left = out * 1000 + left * 1000 // total, left * 1000 % total
    return out + 1


def _compare(top: int, prior: int):
    """Compares the sources of one language over some of its terms."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows[rows["term"].isna()].sort_values("source")
        counted = rows[rows["term"].notna()]
        sources, terms = pd.Index(groups["source"]), pd.Index(counted["term"].unique())
        counts = np.zeros((len(terms), len(sources)), np.int64)
        counts[terms.get_indexer(counted["term"]), sources.get_indexer(counted["source"])] = counted["count"]
        room = prior * int(groups["terms"].iloc[0])
        shares, parts = np.zeros_like(counts), []
        if len(terms):
            shares = share(counts + prior, groups["count"].to_numpy() + room)
            usual = share(counts.sum(1) + prior, np.int64(groups["count"].sum() + room))
        for i, source in enumerate(sources):
            others = np.arange(len(sources)) != i
            apart = np.abs(shares - shares[:, i:i + 1]).sum(0)
            parts.append(pd.DataFrame({"source": source, "part": "pair", "item": sources[others], "value": apart[others]}))
            if len(terms):
                above = np.where(counts[:, i] > 0, shares[:, i] - usual, 0)
                # Python compares texts by code point, which is the order of their UTF-8 bytes.
                best = sorted(np.flatnonzero(above > 0), key=lambda t: (-above[t], terms[t]))[:top]
                parts.append(pd.DataFrame({"source": source, "part": "term", "item": terms[best], "value": above[best]}))
        return pd.concat(parts).assign(lang=rows["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]

    return run


def audit(docs: DataFrame, least_docs: int = 30, top: int = 50, prior: int = 5) -> DataFrame:
    """Compare every source with the others of its language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the distance to each other source: the sum, over all terms that
    ``least_docs`` documents of the language have, of the difference of their shares.
    Part ``term`` has the ``top`` terms that the source uses more than its language
    does, with the difference.  Shares are billionths of the source's kept terms, each
    term counted ``prior`` times more.  Null texts, languages and sources count as
    empty; a source without kept terms is compared by its even shares, and all
    distances are 0 in a language without kept terms.  Equal rows count each.
    """
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(known("lang"), known("source"), text_bytes().alias("bytes"))
    kept = saved(frequent_terms(docs, least_docs), "kept-terms")
    counted = saved(count_terms(docs, kept), "source-terms")
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    most = of_lang.agg(F.max("terms")).first()[0] or 0
    buckets = 1 + most // _BUCKET_TERMS
    groups = (docs.groupBy("lang", "source").agg(F.lit(0).alias("none"))
              .join(counted.groupBy("lang", "source").agg(F.sum("count").alias("count")), ["lang", "source"], "left")
              .join(of_lang, "lang", "left").fillna(0, ["count", "terms"]))
    bucket: Column = F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int").alias("bucket")
    rows = counted.select("lang", "source", "term", "count", F.lit(0).cast("long").alias("terms"), bucket).union(
        groups.select("lang", "source", F.lit(None).cast("string"), "count", "terms",
                      F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    found = rows.groupBy("lang", "bucket").applyInPandas(
        _compare(top, prior), "lang string, source string, part string, item string, value bigint")
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return audit(read_table(spark, tables_dir, "documents"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
