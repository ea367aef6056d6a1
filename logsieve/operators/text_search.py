"""Finding many texts in many others at once.

Every stretch of a message that could be one of the texts is looked up in a table of
bits, where each text has marked its beginnings and its whole.  Short beginnings come
first, so most places of a message are looked up once and then left.  The few stretches
that have all their marks are then joined with the texts themselves.  So tasks hold the
bits only, each message is read once whatever the number of texts, and nothing but equal
characters counts as found.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of the table of bits.  More texts than it has room for only give more stretches to join.
PORTION_BYTES = 64 << 20
#: Bits of the table for each text, and the marks of its whole.  Each of its beginnings has one, which leaves most bits free.
_ROOM, _MARKS = 48, [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]
_BEGINNING_MARKS = _MARKS[:1]
#: Bits in one value of Spark's bitmap functions.
_BITMAP = 1 << 15
#: Bytes of messages looked at together.
_BLOCK = 1 << 16
#: The hash of a stretch is a polynomial of its bytes at this point, modulo 2^64.
_POINT = 0x5851F42D4C957F2D


def find_texts(messages: DataFrame, needles: DataFrame, text: str = "text", portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """The columns of ``messages`` but ``text``, and ``needle``, for each needle that occurs anywhere in the text.

    ``needles`` has one column ``needle``; nulls, empty and repeated ones change nothing.
    Characters are compared one by one: case, white space and Unicode form count.  A
    needle is given once for each row, however often it occurs there.  A task holds
    ``portion_bytes`` of what is searched for at most.
    """
    needles = needles.select("needle").where(F.col("needle") != "").distinct()
    number, sizes = needles.agg(F.count("*"), F.collect_set(F.octet_length("needle"))).first()
    sizes = sorted(sizes)
    bits = min((_ROOM * number).bit_length(), (8 * portion_bytes).bit_length() - 1)
    keep = [c for c in messages.columns if c != text]
    marks = needles.select(F.col("needle").cast("binary")).mapInArrow(_marker(bits, [*by_beginning(sizes)]), "mark bigint")
    table = np.zeros((max(1, (1 << bits) // _BITMAP), _BITMAP // 8), np.uint8)
    for place, bitmap in zip(*marks.groupBy(F.shiftright("mark", 15).alias("place")).agg(
            F.bitmap_construct_agg(F.col("mark") % _BITMAP)).toArrow().columns, strict=True):
        table[place.as_py()] = np.frombuffer(bitmap.as_py(), np.uint8)
    held = messages.sparkSession.sparkContext.broadcast(table.tobytes())
    schema = messages.select(*keep, F.lit(b"").alias("needle")).schema
    likely = messages.select(*keep, F.col(text).cast("binary")).mapInArrow(_searcher(held, bits, sizes, keep), schema)
    return likely.withColumn("needle", F.col("needle").cast("string")).join(needles, "needle", "left_semi").select(*keep, "needle")


def by_beginning(sizes: list[int]) -> dict[int, list[int]]:
    """Sorted sizes of texts by that of their longest beginning, the largest power of two within them."""
    found: dict[int, list[int]] = {}
    for size in sizes:
        found.setdefault(1 << (size.bit_length() - 1), []).append(size)
    return found


def blocks(data: bytes, longest: int) -> Iterator[tuple[int, int, Callable]]:
    """Cut ``data`` into blocks: first and last position, and the hash of ``size`` bytes from places ``at`` in the block."""
    most = max(_BLOCK, longest)
    reach = min(most + longest, len(data)) + 1
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(reach, p, np.uint64)))
                       for p in (_POINT, pow(_POINT, -1, 1 << 64)))
    for start in range(0, len(data), most):
        part = np.frombuffer(data, np.uint8, min(most + longest, len(data) - start), start)
        sums = np.append(np.uint64(0), np.cumsum(part * powers[:len(part)]))

        def hashed(at: np.ndarray, size: int | np.ndarray, sums: np.ndarray = sums) -> np.ndarray:
            value = ((sums[at + size] - sums[at]) * inverse[at] + np.asarray(size).astype(np.uint64)) * np.uint64(_MARKS[0])
            return value ^ (value >> np.uint64(32))

        yield start, min(start + most, len(data)), hashed


def places(hashes: np.ndarray, mark: int, bits: int) -> np.ndarray:
    """Where in a table of 2^bits bits the hashes have one of their marks."""
    return ((hashes * np.uint64(mark)) >> np.uint64(64 - bits)).astype(np.int64)


def _marker(bits: int, heads: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needles = batch.column(0).to_pylist()
            sizes = np.array([len(n) for n in needles], np.int64)
            starts = np.cumsum(sizes) - sizes
            for start, stop, hashed in blocks(b"".join(needles), int(sizes.max(initial=0))):
                own = slice(*np.searchsorted(starts, [start, stop]))
                at, size = starts[own] - start, sizes[own]
                begun, whole = np.concatenate([hashed(at[size >= head], head) for head in heads]), hashed(at, size)
                marks = [places(begun, m, bits) for m in _BEGINNING_MARKS] + [places(whole, m, bits) for m in _MARKS]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks))], ["mark"])

    return run


def _searcher(held, bits: int, sizes: list[int], keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(held.value, np.uint8)
        by_head = by_beginning(sizes)

        def marked(hashed: Callable, at: np.ndarray, size: int, marks: list[int]) -> np.ndarray:
            """Those of the places ``at`` from which ``size`` bytes have all these marks."""
            hashes = hashed(at, size)
            for mark in marks:
                if not len(at):
                    break
                place = places(hashes, mark, bits)
                there = np.flatnonzero(table[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                at, hashes = at[there], hashes[there]
            return at

        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).to_pylist()]
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            found = set()
            for start, stop, hashed in blocks(data, sizes[-1]) if sizes else ():
                first, last = np.searchsorted(ends, [start, stop - 1], "right")
                own = ends[first:last + 1]
                row = np.repeat(np.arange(first, last + 1), np.diff(np.minimum(own, stop), prepend=start))
                room = ends[row] - np.arange(start, stop)
                begun = np.arange(stop - start)
                for head, known in by_head.items():  # a longer beginning is only looked for where the shorter ones are
                    begun = marked(hashed, begun[room[begun] >= head], head, _BEGINNING_MARKS)
                    for size in known if len(begun) else ():
                        at = marked(hashed, begun[room[begun] >= size], size, _MARKS)
                        found.update((r, data[a:a + size]) for r, a in zip(row[at].tolist(), (at + start).tolist(), strict=True))
            rows, hits = zip(*found, strict=True) if found else ((), ())
            chosen = batch.select(keep).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(hits, pa.binary())], [*keep, "needle"])

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
