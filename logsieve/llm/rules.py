"""Quality rules: junk texts, and lines that recur across a host's documents.

Lines are normalised (case, digits and spacing do not matter) and hashed.  For
every host the distinct documents with a line are counted; copies and near copies
of a document (whose SimHash fingerprints differ in few bits) count once.  Lines
above the limits are boilerplate: they are removed, and a document that has
little text left is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.simhash import near_links, text_fingerprint
from logsieve.llm.tables import joined, matched, with_row_key, with_text
from logsieve.llm.words import LOWER, Block, blocks, mix, ranges, running, span_hashes, text_bytes
from logsieve.operators.components import connected_components
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

REPEAT_WINDOW = 8
#: Documents are copies if the fingerprints of their 3-word shingles differ in at most 3 bits.
COPY_SHINGLE, COPY_BITS = 3, 3
_NEWLINE = 10
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Letters in lower case, every digit as 0.
_NORMAL = LOWER.copy()
_NORMAL[48:58] = 48
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs before in the same owner's rows, and whether it occurs again at all."""
    order = np.argsort(mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1))), kind="stable")
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, twice = np.zeros(len(values), bool), np.zeros(len(values), bool)
    earlier[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return np.stack([earlier, twice])


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, byte start, byte end and word bounds of every line with a word."""
    breaks = np.flatnonzero(block.data == _NEWLINE)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    owner = np.searchsorted(block.offsets, start, "right") - 1
    end = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, start)], block.offsets[owner + 1])
    words = np.stack([np.searchsorted(block.start, start), np.searchsorted(block.start, end)])
    full = words[1] > words[0]
    return owner[full], start[full], end[full], words[:, full]


def line_hashes(block: Block, words: np.ndarray) -> np.ndarray:
    """Hash of each line's normalised words."""
    return ranges(running(block.hashes(_NORMAL)), words[0], words[1])


def measure(block: Block) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Per document the counts; per line its owner, and hash and words."""
    sums = np.zeros((2, len(block.data) + 1), np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=sums[0, 1:])
    np.cumsum(_SYMBOLS[block.data], out=sums[1, 1:])
    hashes, counts = block.hashes(), block.counts
    # Words covered by windows that occur twice in their document.
    at = np.arange(len(hashes))
    at = at[at + REPEAT_WINDOW <= np.repeat(block.bounds[1:], counts)]
    owner = block.owner
    _, twice = repeated(owner[at], ranges(running(hashes), at, at + REPEAT_WINDOW))
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, at[twice], 1)
    np.add.at(steps, at[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(steps[:-1]) > 0
    lines, start, end, words = lines_of(block)
    earlier, _ = repeated(lines, span_hashes(block.data, start, end))
    found = [counts, block.per_doc(sums[0][block.end] - sums[0][block.start]),
             sums[1][block.offsets[1:]] - sums[1][block.offsets[:-1]],
             np.bincount(lines[earlier], minlength=block.docs), block.per_doc(covered.astype(np.int64))]
    return found, lines, [line_hashes(block, words).view(np.int64), words[1] - words[0]]


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, source``, the counts, ``fingerprint`` and ``lines`` (hash, words) of every row."""
    line = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    names = ["doc_id", "row_key", "source", *_COUNTS, "fingerprint", "lines"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                counts, owner, columns = measure(block)
                ends = np.searchsorted(owner, np.arange(block.docs + 1)).astype(np.int32)
                lines = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(line))
                *keys, texts = [batch.column(i).slice(block.first, block.docs) for i in range(4)]
                prints = [text_fingerprint(t.as_py(), COPY_SHINGLE) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(c, pa.int64()) for c in [*counts, prints]), pa.ListArray.from_arrays(ends, lines)],
                    names)

    return with_row_key(docs, "source", text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id bigint, row_key bigint, source string, " + "".join(f"{c} bigint, " for c in _COUNTS)
        + "fingerprint bigint, lines array<struct<line: bigint, words: bigint>>")


def line_documents_seen(lines: DataFrame, prints: DataFrame) -> DataFrame:
    """``host, line, seen``: the distinct documents of the host that have the line.

    ``lines`` has ``host, line, fingerprint``, and ``prints`` every ``fingerprint``
    once.  Fingerprints linked by a chain of near ones are one document.
    """
    roots = connected_components(near_links(prints, COPY_BITS)).withColumnRenamed("id", "fingerprint")
    return (lines.select("host", "line", "fingerprint").distinct().join(roots, "fingerprint", "left")
            .select("host", "line", F.coalesce("root", "fingerprint").alias("document")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("seen")))


def judge(docs: DataFrame, least_words: int = 20, most_repeated: float = 30, line_share: float = 0.02,
          line_documents: int = 10, least_left: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """The verdict on every row, and the lines to remove.

    The first table has ``doc_id, row_key``, the counts, ``n_removed_words``,
    ``base_failed`` and ``kept``.  A text fails the base rules with under
    ``least_words`` words or with over ``most_repeated`` percent of them in
    repeated 8-word windows.  A line is boilerplate if at least
    ``line_documents`` distinct documents of its source and over ``line_share``
    of that source's documents have it (near copies are one); a document that keeps under ``least_left``
    of its words is rejected.  Null sources are one host, null texts have no
    words.  The second table lists ``doc_id, row_key, lines`` (hashes) where a
    kept document has boilerplate.
    """
    rows = saved(text_measures(docs), "text-measures")
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    lines = rows.select("doc_id", "row_key", host, "fingerprint", F.posexplode("lines").alias("at", "found")).select(
        "doc_id", "row_key", "host", "fingerprint", "at", "found.*")
    prints = saved(rows.select("fingerprint").distinct(), "distinct-fingerprints")
    sizes = rows.groupBy(host).agg(F.count("*").alias("documents"))
    common = (line_documents_seen(lines, prints).where(F.col("seen") >= line_documents)
              .join(sizes, "host").where(F.col("seen") > F.col("documents") * line_share).select("host", "line"))
    # At most one entry per line of a document, also where rows repeat.
    removed = saved(
        lines.join(common, ["host", "line"]).groupBy("doc_id", "row_key")
        .agg(F.collect_set(F.struct("at", "words", "line")).alias("found"))
        .select("doc_id", "row_key", F.array_distinct("found.line").alias("lines"),
                F.aggregate("found.words", F.lit(0).cast("long"), lambda a, b: a + b).alias("removed")), "common-lines")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    verdicts = (joined(rows.drop("lines", "fingerprint"), removed.drop("lines"))
                .withColumn("n_removed_words", F.coalesce("removed", F.lit(0))).drop("removed")
                .withColumn("base_failed", failed)
                .withColumn("kept", ~failed & (left >= F.col("n_words") * least_left)))
    return verdicts, removed.select("doc_id", "row_key", "lines")


def clean_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without rejected rows and without boilerplate lines.

    Texts that lose no line stay as they are; in others the remaining lines are
    joined as they were, and ``n_chars`` follows.
    """
    verdicts, removed = judge(docs, **limits)
    decisions = joined(verdicts.where("kept").select("doc_id", "row_key").distinct(), removed)
    found = matched(docs, decisions, "inner")
    lines = found.columns[-1]

    @F.pandas_udf("string")
    def without(texts: pd.Series, unwanted: pd.Series) -> pd.Series:
        return pd.Series([t and drop_lines(t.encode(), u).decode() for t, u in zip(texts, unwanted, strict=True)])

    cut = F.col(lines).isNotNull()
    return with_text(found, without(F.when(cut, F.col("text")), lines), cut).select(*docs.columns)


def drop_lines(text: bytes, unwanted: np.ndarray) -> bytes:
    """The text without the lines of these hashes."""
    block = next(blocks(pa.array([text], pa.binary())))
    _, start, end, words = lines_of(block)
    gone = np.isin(line_hashes(block, words).view(np.int64), unwanted)
    parts, at = [], 0
    for a, b in zip(start[gone].tolist(), end[gone].tolist(), strict=True):
        parts.append(text[at:a])
        at = b + 1
    return b"".join([*parts, text[at:]])


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of the quality rules for every document."""
    verdicts, _ = judge(read_table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *_COUNTS, "base_failed", "kept", "n_removed_words")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
