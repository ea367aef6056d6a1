"""Text column functions shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 at either edge: what Java's String.trim removes.
# Spark's trim only removes spaces, so lookups and the cipher use this one.
_CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Line breaks of text files: CRLF, a lone CR, or LF.
LINE_BREAK = r"\r\n|\r|\n"


def control_trim(c: Column) -> Column:
    """Remove every leading and trailing character up to U+0020."""
    return F.regexp_replace(c, _CONTROL_EDGES, "")


def utf8_text(raw: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(raw.cast("string"))


def utf8_replaced(raw: Column) -> Column:
    """Bytes as text, every invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def lines(text: Column) -> Column:
    """Array of the lines of ``text`` (LF, CR or CRLF breaks)."""
    return F.split(text, LINE_BREAK)
