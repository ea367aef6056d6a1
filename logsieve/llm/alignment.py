"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenisations of a text cover the same bytes.  Every token points to the
farthest-right token of the other side that it overlaps.  Following these pointers
twice as far each time leads all tokens of a connected stretch to the same last
token, which names their group.  Groups are the smallest stretches that both
tokenizers cut out alike.

Neither tokenizer joins a blank between two words to the word before it, so a
word with its blank is aligned once and remembered.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsieve.llm.words import text_bytes
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

#: Linked pairs whose document counts are looked up in every task; the others are joined.
COMMON_PAIRS = 1 << 18
#: A blank between two words.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Long texts are worked through in slices of about this many characters.
_SLICE = 1 << 18
#: Characters of aligned stretches to remember; one longer than ``_WORD`` hardly comes again.
_REMEMBERED, _WORD = 1 << 20, 40


def slices(text: str, most: int = _SLICE) -> Iterator[list[str]]:
    """The stretches of a text, in lists of about ``most`` characters.

    A stretch ends where one blank stands between two words; that blank belongs
    to the next stretch and is left out here.
    """
    at = 0
    while len(text) - at > most and (cut := _BETWEEN_WORDS.search(text, at + most)):
        yield _BETWEEN_WORDS.split(text[at:cut.start()])
        at = cut.end()
    yield _BETWEEN_WORDS.split(text[at:] if at else text)


def linked_groups(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align two sequences of tokens that cover the same bytes, given where each token ends.

    Returns the group of every token of either side (numbered from 0, in order), and
    for each token of the first side the range of tokens it overlaps.
    """
    a_start, b_start = np.append(0, a_end[:-1]), np.append(0, b_end[:-1])
    low, high = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
    last = np.searchsorted(a_start, b_end, "left") - 1
    # Tokens of the second side come after those of the first; one that ends with its partner is the last of its group.
    own = np.arange(len(a_end), len(a_end) + len(b_end))
    follows = np.append(len(a_end) + high - 1, np.where(a_end[last] == b_end, own, last))
    while not np.array_equal(farther := follows[follows], follows):
        follows = farther
    group = np.unique(follows, return_inverse=True)[1]
    return group[:len(a_end)], group[len(a_end):], low, high


class Aligner:
    """Aligned tokens of stretches of text by a byte-level BPE and a sentence-piece vocabulary."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        # Bytes that are printable stand for themselves in the first vocabulary, the others for 256, 257, ...
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in vocabulary.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        # Each token as text with what can follow it: a token of its side, the other side, the next group.
        self.a_text, self.b_text = (np.array([f"{i}{after}" for after in ",|;" for i in range(len(sizes))], object)
                                    for sizes in (self.a_size, self.b_size))
        #: Aligned stretches; those of ``older`` that come again move to ``known``.
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.held, self.passing = 0, []

    def learn(self, stretches: Iterable[str]) -> None:
        """Align all stretches that aren't known yet, together."""
        missing = set(stretches).difference(self.known)
        self.held += sum(len(s) for s in missing if len(s) <= _WORD)
        self.passing += [s for s in missing if len(s) > _WORD]
        self.known.update({s: self.older.get(s) for s in missing})
        new = list(missing.difference(self.older))
        if not new:
            return
        wanted = [f" {s}" for s in new]
        a = [e.ids for e in self.a.encode_batch_fast(wanted, add_special_tokens=False)]
        b = self.b.encode(new, num_threads=1)
        # A stretch whose bytes are lost on either side stays None.
        good = [n for n, text in enumerate(wanted) if b"".join([self.a_bytes[i] for i in a[n]]) == text.encode()
                == b"".join([self.b_bytes[i] for i in b[n]])]
        if not good:
            return
        a, b = [a[n] for n in good], [b[n] for n in good]
        a_count, b_count = (np.append(0, np.cumsum([*map(len, side)])) for side in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        # Both sides end together after every stretch, so groups and links stay within it.
        a_group, b_group, low, high = linked_groups(np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids]))
        links = np.append(0, np.cumsum(high - low))
        partner = np.arange(links[-1]) + np.repeat(low - links[:-1], high - low)
        pairs = ((np.repeat(a_ids, high - low) << 32) + b_ids[partner]).tobytes()
        # In the text, a group's tokens of the second side follow those of the first.
        a_first, b_first = (np.searchsorted(g, np.arange(a_group[-1] + 2)) for g in (a_group, b_group))
        text = np.empty(len(a_ids) + len(b_ids), object)
        a_last, b_last = (np.diff(g, append=g[-1] + 1) for g in (a_group, b_group))
        text[np.arange(len(a_ids)) + b_first[a_group]] = self.a_text[a_ids + a_last * len(self.a_size)]
        text[np.arange(len(b_ids)) + a_first[b_group + 1]] = self.b_text[b_ids + 2 * b_last * len(self.b_size)]
        text, ends = text.tolist(), (a_count + b_count).tolist()
        groups = np.append(a_group, a_group[-1] + 1)[a_count]
        cuts = (8 * links[a_count]).tolist()
        numbers = zip(*(np.diff(n).tolist() for n in (a_count, b_count, groups)), strict=True)
        for n, (at, counts) in enumerate(zip(good, numbers, strict=True)):
            self.known[new[at]] = (*counts, pairs[cuts[n]:cuts[n + 1]], "".join(text[ends[n]:ends[n + 1]]))

    def align(self, parts: Iterable[list[str]]) -> tuple[int, int, int, np.ndarray, str]:
        """Numbers of tokens of both sides and of groups, all linked pairs, and the groups as text."""
        counts, pairs, groups = np.zeros(3, np.int64), [], []
        for stretches in parts:
            self.learn(stretches)
            found = [self.known[s] for s in stretches]
            if None in found:
                return 0, 0, 0, np.empty(0, np.int64), ""
            *numbers, linked, texts = zip(*found, strict=True)
            counts += [sum(n) for n in numbers]
            pairs.append(b"".join(linked))
            groups += texts
        return *counts.tolist(), np.frombuffer(b"".join(pairs), np.int64), "".join(groups)[:-1]

    def align_all(self, texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, str]]:
        """``align`` for several texts, whose new stretches are aligned together."""
        for stretch in self.passing:
            del self.known[stretch]
        self.passing.clear()
        if self.held > _REMEMBERED:
            self.older, self.known, self.held = self.known, {}, 0
        short = [list(slices(t)) if 0 < len(t) <= _SLICE else None for t in texts]
        self.learn(s for parts in short if parts for part in parts for s in part)
        for text, parts in zip(texts, short, strict=True):
            yield self.align(parts or (slices(text) if text else ()))


def _decoded(text: bytes) -> str:
    """The text, or an empty one if it isn't valid UTF-8: it couldn't be given back."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return ""


def worker_aligner(held: dict) -> Aligner:
    """The aligner of this Python worker, kept in ``held`` for its later tasks.

    The tokenizers keep memory when they are dropped, so one for each task would fill a worker.
    """
    if "aligner" not in held:
        # A task has one core; more threads would each keep words of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        held["aligner"] = Aligner(*held["vocabularies"])
    return held["aligner"]


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of every whole text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times``.
    ``groups`` lists the token ids of both sides, as in ``5,7|12;8|3,4``.  ``pairs`` has
    the distinct linked pairs (first id * 2^32 + second id) and ``times`` how often
    each stands in the text.  ``first`` is the path of a byte-level BPE file and
    ``second`` of a sentence-piece model, both readable by the Spark driver.

    Both sides encode the text with a blank before it.  Null and empty texts, and
    texts that either side can't give back byte by byte, have no tokens.  Equal
    rows are aligned row by row.
    """
    files = Path(first).read_text(), Path(second).read_bytes()
    # All tasks of a worker are given the same copy of a broadcast value.
    held = docs.sparkSession.sparkContext.broadcast({"vocabularies": files})
    number, many = pa.int64(), pa.list_(pa.int64())
    types = [number] * 5 + [pa.string(), many, many]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(held.value)
        for batch in batches:
            sizes, first = pc.binary_length(batch.column(1)).to_numpy().cumsum(), 0
            while first < len(sizes):
                # Documents of about a slice together, and one at least.
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _SLICE, "right")))
                texts = [_decoded(t.as_py()) for t in batch.column(1)[first:last]]
                rows = []
                for doc_id, (*counts, links, groups) in zip(batch.column(0)[first:last], aligner.align_all(texts), strict=True):
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((doc_id.as_py(), *counts, len(links), groups, pairs, times))
                yield batch_of(rows)
                first = last

    return docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
             "pairs array<bigint>, times array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs, best`` over all documents: how many have the pair linked, and whether no pair of
    the same first id is in more."""
    counted = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")),
                    "linked-pairs")
    first = F.shiftright("pair", 32).alias("first")
    # One row for each token of the first vocabulary at most.
    most = counted.groupBy(first).agg(F.max("docs").alias("most"))
    return counted.withColumn("first", first).join(F.broadcast(most), "first").select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the whole corpus says about each document's links.

    ``n_best`` counts the links whose pair is in as many documents as any pair of
    its first id, ``count_sum`` adds up the documents of every link's pair.  The
    ``common`` most frequent pairs are looked up inside the tasks; the others are
    joined, with the same result.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = saved(pair_counts(aligned), "pair-counts")
    frequent = F.broadcast(saved(counts.orderBy(F.desc("docs"), "pair").limit(common), "common-pairs"))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    totals = lambda rows: rows.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    rare = links.join(frequent, "pair", "left_anti").join(counts.join(frequent, "pair", "left_anti"), "pair")
    found = (totals(links.join(frequent, "pair")).union(totals(rare)).groupBy("row")
             .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.drop("pairs", "times").join(found, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, first: str | None = None,
                        second: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with a checksum of the groups.

    The vocabularies default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    paths = [given or os.path.join(os.environ["TOKENIZER_DIR"], name)
             for given, name in ((first, "byte_bpe_50k.json"), (second, "piece_bpe_32k.model"))]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align(read_table(spark, tables_dir, "documents"), *paths).withColumn("groups", digest)
    return link_support(found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                      F.col("groups").alias("groups_sha256"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
