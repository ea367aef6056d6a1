"""Packing tokenised documents into sequences of fixed length.

Pieces are dealt into partitions and packed by best-fit decreasing.  Dual
feasible functions give a lower bound on the sequences a partition needs.  A
partition that meets its bound is done.  The others keep their full sequences,
exchange the documents of the rest in pairs of partitions and pack again; the new
packing is taken if it needs fewer sequences.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm.tables import with_row_key
from logsieve.llm.words import text_bytes
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces packed together by one task in the first pass.
PARTITION_PIECES = 50_000
#: Token ids handed on at once, in bytes.
_BATCH_BYTES = 1 << 21
#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KNOWN_WORDS = 1 << 17
#: White space too long for the split pattern, which backtracks over all of it.
_LONG = 1000
_LONG_SPACE = re.compile(rf"\s{{{_LONG}}}")


class TextEncoder:
    """Token ids of texts by a byte-level BPE vocabulary (a ``tokenizers`` JSON file).

    A token never reaches across a blank that stands between two words, so words
    are encoded once and remembered.  Texts with other white space at a word's
    edge are encoded whole.  Texts that spell a special token or have very long
    runs of white space go through the ``tokenizers`` library itself.
    """

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        # Bytes that are printable stand for themselves in the vocabulary, the others for 256, 257, ...
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        ranks = {bytes(letters[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.definition, self.exact = definition, None
        self.known: dict[str, bytes | None] = {}

    def _word(self, word: str) -> bytes | None:
        """Ids of a word after a blank; None if it can't be encoded on its own."""
        if len(self.known) >= _KNOWN_WORDS:
            self.known.clear()
        clean = word and not word[0].isspace() and not word[-1].isspace() and len(word) < _LONG
        found = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes() if clean else None
        self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.special):
            return self._exactly(text)
        first, *words = text.split(" ")
        if first and not first[-1].isspace() and len(first) < _LONG:
            known, missing = self.known, self._word
            parts = [known[w] if w in known else missing(w) for w in words]
            if None not in parts:
                return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(parts)
        if _LONG_SPACE.search(text):
            return self._exactly(text)
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def _exactly(self, text: str) -> bytes:
        self.exact = self.exact or Tokenizer.from_str(self.definition)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cuts(length: int, most: int) -> list[tuple[int, int]]:
    """``(start, end)`` of a document's pieces: full ones, but for the first."""
    first = length % most or min(length, most)
    return [(0, first), *((at, at + most) for at in range(first, length, most))]


def pieces(docs: DataFrame, tokenizer: str, with_ids: bool = False, most: int = SEQUENCE_TOKENS,
           end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``most`` tokens.

    Returns ``doc_id, row_key, piece, start, length, ids_crc32`` and, if asked
    for, ``ids`` (little-endian unsigned 32-bit).  ``tokenizer`` is the path of a
    byte-level BPE file that the Spark driver can read.
    """
    definition = Path(tokenizer).read_text()
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id bigint, row_key bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    names = [c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids

    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for batch in batches:
            rows, held = [], 0
            for doc_id, row_key, text in zip(*batch.columns, strict=True):
                doc_id, row_key = doc_id.as_py(), row_key.as_py()
                ids = encoder.encode(text.as_py().decode("utf-8", "replace")) + end
                for n, (a, b) in enumerate(cuts(len(ids) // 4, most)):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, row_key, n, a, b - a, zlib.crc32(part), part)[:6 + with_ids])
                    held += len(part) * with_ids
                    if held >= _BATCH_BYTES:
                        yield table(rows)
                        rows, held = [], 0
            if rows:
                yield table(rows)

    rows = with_row_key(docs, text_bytes().alias("bytes"))
    return rows.mapInArrow(run, schema + ", ids binary" * with_ids)


def least_sequences(lengths: np.ndarray, most: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths."""
    counts = np.bincount(lengths, minlength=most + 1)
    size = np.arange(most + 1)
    found = -(-int(counts @ size) // most)
    pieces_over = np.r_[np.cumsum(counts[::-1])[::-1], 0]
    tokens_over = np.r_[np.cumsum((counts * size)[::-1])[::-1], 0]
    for small in range(1, most // 2 + 1):
        # Pieces over most - small fill a sequence, those under small count nothing.
        alone = pieces_over[most - small + 1]
        found = max(found, int(alone - -(tokens_over[small] - tokens_over[most - small + 1]) // most))
    for k in range(1, 21):
        # (k + 1) * size / most rounded down, in k-ths of a sequence; exact multiples count as they are.
        scaled, exact = (k + 1) * size // most, (k + 1) * size % most == 0
        total = (counts * np.where(exact, size * k, scaled * most)).sum()
        found = max(found, -(-int(total) // (k * most)))
    return found


def best_fit(lengths: np.ndarray, most: int) -> np.ndarray:
    """Sequence number of each piece by best-fit decreasing."""
    chosen = np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(most + 1)]
    open_rooms, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            number = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, number, made = most, made, made + 1
        chosen[i] = number
        if left > size:
            room[left - size].append(number)
            open_rooms |= 1 << (left - size)
    return chosen


def _packer(turn: int, last: bool, most: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; sequences with room stay open while the partition misses its bound."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, part = rows["length"].to_numpy(), int(rows["part"].iloc[0])
        chosen = best_fit(sizes, most)
        made = int(chosen.max()) + 1
        if turn == 0 or made < rows["sequence_id"].nunique():
            order = np.lexsort((-sizes, chosen))
            begin = np.cumsum(sizes[order]) - sizes[order]
            first = np.flatnonzero(np.diff(chosen[order], prepend=-1))
            offset = np.empty(len(rows), np.int64)
            offset[order] = begin - np.repeat(begin[first], np.diff(np.append(first, len(rows))))
            rows = rows.assign(sequence_id=((turn << 24 | part) << 32) + chosen, offset=offset)
        else:
            made = rows["sequence_id"].nunique()
        used = rows.groupby("sequence_id")["length"].transform("sum")
        return rows.assign(open=(used < most) & (made > least_sequences(sizes, most)) & (not last))

    return run


def pack(lengths: DataFrame, most: int = SEQUENCE_TOKENS, exchanges: int = 3,
         partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``most``.

    Rows need ``doc_id, row_key, piece`` too.  Partitions hold about
    ``partition_pieces`` rows, dealt by hash, so neither time nor memory of a
    task grows with the table.
    """
    parts = max(1, -(-lengths.count() // partition_pieces))
    dealt = (lengths.withColumn("sequence_id", F.lit(-1).cast("long")).withColumn("offset", F.lit(0).cast("long"))
             .withColumn("open", F.lit(True))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "row_key", "piece"), F.lit(parts)).cast("int")))
    done = None
    for turn in range(exchanges + 1):
        packed = saved(dealt.groupBy("part").applyInPandas(_packer(turn, turn == exchanges, most), dealt.schema),
                       "packed")
        closed = packed.where("not open").drop("open", "part")
        done = closed if done is None else done.union(closed)
        dealt = packed.where("open").withColumn("part", F.expr("cast(part div 2 as int)"))
        if dealt.isEmpty():
            break
    return done


def packed_documents(docs: DataFrame, tokenizer: str, **options: int) -> DataFrame:
    """Every piece of every document with its token ``ids`` and its place: ``sequence_id`` and ``offset``.

    A sequence is the ``ids`` of its pieces (little-endian unsigned 32-bit) in
    the order of ``offset``.  Only the pieces' lengths are moved to pack them.
    Null texts count as empty and become one end token.  Rows repeated in full are
    packed once each; their pieces carry equal keys.
    """
    # Repeated rows have equal ids and keys, so every piece gets a number of its own.
    every = saved(pieces(docs, tokenizer, with_ids=True).withColumn("number", F.monotonically_increasing_id()), "pieces")
    return pack(every.drop("ids"), **options).join(every.select("number", "ids"), "number").drop("number")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens stand in sequences of at most 1024, with a checksum of each piece.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(saved(pieces(read_table(spark, tables_dir, "documents"), path), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
