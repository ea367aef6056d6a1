"""Words and word hashes of whole texts, computed for many documents at once.

Texts arrive as Arrow binary columns.  All word boundaries are single ASCII
bytes, so words can be found in UTF-8 without decoding.  Hashes are polynomial
sums modulo 2^64, read off running sums, followed by a bit mixer: equal words
(or word sequences) always hash equally, whatever document they stand in.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The bytes that separate words, as a class for Java regular expressions.
SPACES = "[\\x20\\x09-\\x0D]"

#: Documents are handled in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
_SPAN_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def text_bytes(text: Column | str = "text") -> Column:
    """UTF-8 bytes of a text column; null becomes empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.cast("string"), F.lit("")).cast("binary")


def _byte_table(chosen: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


_IS_SPACE = _byte_table(b" \t\n\x0b\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. count-1`` modulo 2^64 (kept between calls up to 1M entries)."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, _SPAN_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 1 << 20:
            _powers[base] = known
    return known[:count]


_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the distinct pairs of a small number and a hash."""
    return np.unique(mix(values.view(np.uint64) ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]


def running(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of ``values``, for ``ranges``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def ranges(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of each byte span (sorted, not overlapping); ``table`` maps bytes first."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + _SPAN_BYTES, "right")))
        low = start[a]
        part = data[low:end[b - 1]]
        part = (part if table is None else table[part]).astype(np.uint64) + np.uint64(1)
        out[a:b] = ranges(running(part), start[a:b] - low, end[a:b] - low)
        a = b
    return out


class Block:
    """Consecutive documents: their bytes and the positions of their words.

    ``between`` marks the bytes that separate words (white space by default).
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray | None = None) -> None:
        self.first, self.data, self.offsets = first, data, offsets
        self.docs = len(offsets) - 1
        word = ~(_IS_SPACE if between is None else between)[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = word[edges]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        ends[edges[1:] - 1] = word[edges[1:] - 1]
        #: Byte positions of the words.
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        #: Words of document d: ``bounds[d]`` up to ``bounds[d + 1]``.
        self.bounds = np.searchsorted(self.start, offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the document it stands in."""
        return np.repeat(np.arange(self.docs), self.counts)

    def hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """A hash per word."""
        return span_hashes(self.data, self.start, self.end, table)

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word, by document."""
        sums = np.zeros(len(values) + 1, np.result_type(values, np.int64))
        np.cumsum(values, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, between: np.ndarray | None = None) -> Iterator[Block]:
    """The documents of a binary column in blocks; a longer document is a block of its own."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary())
    _, positions, values = texts.buffers()
    offsets = np.frombuffer(positions, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + block_bytes, "right")) - 1)
        yield Block(a, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], between)
        a = b


cloudpickle.register_pickle_by_value(sys.modules[__name__])
