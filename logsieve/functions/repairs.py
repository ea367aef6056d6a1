"""Repairs of slightly damaged JSON events."""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from logsieve.functions.json_members import parse_members, strict_decoder

TRAILING = "trailing"
UNCLOSED = "unclosed"
QUOTES = "quotes"

# A string, closed or not, or a brace outside of strings.
_MARKS = re.compile(r'"(?:[^"\\]|\\.)*+"?|[{}]', re.DOTALL)


def first_object(text: str) -> str | None:
    """``text`` up to the brace that closes its first object; None if nothing does."""
    depth = 0
    for mark in _MARKS.finditer(text):
        depth += {"{": 1, "}": -1}.get(mark[0], 0)
        if depth <= 0 and mark[0] == "}":
            return text[:mark.end()]
    return None


def candidates(text: str) -> list[tuple[str, str | None]]:
    """What each repair makes of ``text``, in the order in which they are tried.

    A text that ends in a digit is not closed, since its last number may be cut short.
    """
    return [(TRAILING, first_object(text)),
            (UNCLOSED, None if text[-1:] in tuple("0123456789") else text + "}"),
            (QUOTES, text.replace("'", '"'))]


def repaired(text: Column) -> Column:
    """``repair`` and ``text`` of the first repair that makes an event of a text; null if none does."""
    @F.pandas_udf("struct<repair: string, text: string>")
    def repair(texts: pd.Series) -> pd.DataFrame:
        decoder, nothing = strict_decoder(), frozenset()
        rows = [next((c for c in candidates(t) if parse_members(c[1], nothing, decoder)[0]), (None, None))
                if t is not None else (None, None) for t in texts]
        return pd.DataFrame(rows, columns=["repair", "text"], dtype=object)

    return repair.asNondeterministic()(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
