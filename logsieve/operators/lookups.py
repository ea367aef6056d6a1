"""Lookup files: Java-style properties, ``key:value`` directories and ZIPs.

Every lookup table arrives as a binary file listing ``(path, content, ...)``,
the shape ``spark.read.format("binaryFile")`` produces.  Each file is one row,
so files are parsed in parallel; the line logic runs as built-in expressions.
Only unzipping needs Python, and it runs per archive on the executors.

Reading order is path (binary order of its UTF-8 text), then line number;
"last value wins" is ``max_by`` over that order, which aggregates partially
before the shuffle whatever the number of lines per key.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.text import control_trim, lines, utf8_replaced

# ---------------------------------------------------------------- key:value


def _kv_parts(line: Column) -> Column:
    """``line`` split at every ':' with trailing empty parts dropped."""
    return F.split(F.regexp_replace(line, r":+\z", ""), ":")


def kv_lines(files: DataFrame, text: Column, keys: list[str], trim: bool) -> DataFrame:
    """One row per kept ``key:value`` line of each text.

    ``keys`` are carried along (path, entry columns).  Lines with fewer than
    two parts give no row; parts after the second are ignored.
    """
    exploded = files.select(*keys, F.posexplode(lines(text)).alias("pos", "line"))
    parts = _kv_parts(F.col("line"))
    key, value = F.get(parts, 0), F.get(parts, 1)
    if trim:
        key, value = control_trim(key), control_trim(value)
    return (exploded.where(F.size(parts) >= 2)
            .select(*keys, (F.col("pos") + 1).cast("int").alias("line_no"),
                    key.alias("key"), value.alias("value")))


def kv_directory_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, key, value`` of UTF-8 ``key:value`` files, trimmed."""
    return kv_lines(files, utf8_replaced(F.col("content")), ["path"], trim=True)


def last_value_per_key(rows: DataFrame, order: list[str], group: list[str] | None = None) -> DataFrame:
    """``key, value, n_lines``: the value read last per key, and line count."""
    by = (group or []) + ["key"]
    return rows.groupBy(*by).agg(
        F.max_by("value", F.struct(*order)).alias("value"),
        F.count(F.lit(1)).alias("n_lines"))


def key_conflicts(rows: DataFrame, order: list[str]) -> DataFrame:
    """Keys holding at least two distinct values, with the winning value."""
    return (rows.groupBy("key").agg(
                F.count_distinct("value").alias("n_values"),
                F.count_distinct("path").alias("n_files"),
                F.max_by("value", F.struct(*order)).alias("winner"),
                F.array_sort(F.collect_set("value")).alias("values"))
            .where(F.col("n_values") >= 2))


# ------------------------------------------------------------- properties

_WS = "[ \\t\\f]"
# Key up to the first unescaped '=', ':' or blank; blanks, at most one
# separator and blanks again; the rest of the line is the value.
_PROPERTY = (r"\A((?:[^\\=: \t\f]++|\\[\s\S])*+)"
             rf"(?:{_WS}*[=:]{_WS}*|{_WS}+)?"
             r"([\s\S]*)\z")
# Escape tokens: a UTF-16 surrogate pair, one \uXXXX, a backslash and any
# character, or a run of plain characters.
_ESCAPE_TOKEN = (r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
                 r"|\\u[0-9a-fA-F]{4}|\\[\s\S]|[^\\]+")


def _odd_backslashes_at_end(s: Column) -> Column:
    run = F.length(s) - F.length(F.regexp_replace(s, r"\\+\z", ""))
    return F.pmod(run, F.lit(2)) == 1


def _logical_lines(physical: Column) -> Column:
    """Fold physical lines into logical ones, as ``Properties.load`` reads.

    Leading blanks are dropped; blank lines and '#'/'!' comments are skipped
    unless they continue a line; a line ending in an odd number of
    backslashes continues on the next one.
    """
    init = F.struct(F.array().cast("array<string>").alias("done"),
                    F.lit("").alias("cur"), F.lit(False).alias("cont"))

    def step(acc, line):
        s = F.regexp_replace(line, r"\A[ \t\f]+", "")
        skip = ~acc["cont"] & ((s == "") | s.startswith("#") | s.startswith("!"))
        body = F.concat(acc["cur"], s)
        more = _odd_backslashes_at_end(s)
        cut = F.substring(body, 1, F.length(body) - 1)
        return (F.when(skip, F.struct(acc["done"].alias("done"), F.lit("").alias("cur"),
                                      F.lit(False).alias("cont")))
                .when(more, F.struct(acc["done"].alias("done"), cut.alias("cur"),
                                     F.lit(True).alias("cont")))
                .otherwise(F.struct(F.when(body == "", acc["done"])
                                    .otherwise(F.array_append(acc["done"], body)).alias("done"),
                                    F.lit("").alias("cur"), F.lit(False).alias("cont"))))

    def finish(acc):
        return F.when(acc["cont"] & (acc["cur"] != ""), F.array_append(acc["done"], acc["cur"])) \
            .otherwise(acc["done"])

    return F.aggregate(lines(physical), init, step, finish)


def _unescape(s: Column) -> Column:
    toks = F.regexp_extract_all(s, F.lit(_ESCAPE_TOKEN), 0)

    def one(t):
        hexes = F.regexp_replace(t, r"\\u", "")
        return (F.when(t.rlike(r"^\\u[dD][89a-fA-F][0-9a-fA-F]{2}$"), F.lit("\ufffd"))
                .when(t.startswith("\\u") & (F.length(t) >= 6),
                      F.decode(F.unhex(hexes), "UTF-16BE"))
                .when(t == "\\t", F.lit("\t")).when(t == "\\n", F.lit("\n"))
                .when(t == "\\r", F.lit("\r")).when(t == "\\f", F.lit("\f"))
                .when(t.startswith("\\"), F.substring(t, 2, 1))
                .otherwise(t))

    return F.array_join(F.transform(toks, one), "")


def property_entries(files: DataFrame) -> DataFrame:
    """``path, entry_no, key, value`` of ISO-8859-1 properties files."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    logical = files.select("path", F.posexplode(_logical_lines(text)).alias("entry_no", "line"))
    raw_key = F.regexp_extract(F.col("line"), _PROPERTY, 1)
    raw_value = F.regexp_extract(F.col("line"), _PROPERTY, 2)
    return logical.select("path", "entry_no",
                          _unescape(raw_key).alias("key"), _unescape(raw_value).alias("value"))


def properties(files: DataFrame) -> DataFrame:
    """``path, key, value``: one row per file and key, the last one winning."""
    return (property_entries(files).groupBy("path", "key")
            .agg(F.max_by("value", F.col("entry_no")).alias("value")))


# -------------------------------------------------------------------- ZIP

ZIP_ENTRY = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("entry_index", T.IntegerType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _read_archive(path: str, content: bytes) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            files = [info for info in archive.infolist() if not info.is_dir()]
            return [(path, i, info.filename, archive.read(info), None)
                    for i, info in enumerate(files, start=1)]
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError,
            NotImplementedError, RuntimeError) as exc:
        return [(path, None, None, None, f"{type(exc).__name__}: {exc}")]


def _archive_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield pd.DataFrame(_read_archive(path, bytes(content)), columns=ZIP_ENTRY.fieldNames())


def zip_entries(archives: DataFrame) -> DataFrame:
    """File entries of each archive in central-directory order.

    An archive that cannot be read gives a single row with ``error`` set and
    no entries; an empty archive gives no row at all.
    """
    return archives.select("path", "content").mapInPandas(_archive_batches, ZIP_ENTRY)


def kv_zip_lines(entries: DataFrame) -> DataFrame:
    """``path, entry_index, entry_name, line_no, key, value``, untrimmed."""
    ok = entries.where(F.col("error").isNull())
    return kv_lines(ok, utf8_replaced(F.col("data")), ["path", "entry_index", "entry_name"],
                    trim=False)


# Executors run the archive reader above; ship it with the task so that they
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
