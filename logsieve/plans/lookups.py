"""Lookup-file jobs and the operands that routing rules read from them.

Lookup tables are file listings (``path, modification_time, length,
content``).  Operands are read once, when a routing job starts, as a single
value: the aggregation leaves at most one row per key, so fetching it to the
driver moves one string.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.lookups import (key_conflicts, kv_directory_lines, kv_zip_lines,
                                        last_value_per_key, properties, property_entries,
                                        zip_entries)
from logsieve.session import run_folder
from logsieve.sinks.tables import write_table
from logsieve.sources.tables import read_table

log = logging.getLogger(__name__)

PROPERTIES_FILES = "props_files"
KV_DIRECTORY_FILES = "kv_dir_files"
KV_ZIP_ARCHIVES = "kv_zip_archives"

IP_FILE = "file:/data/conf/ip.txt"
RULES_FILE = "file:/data/conf/gateway_rules.properties"
AGE_ZIP = "file:/data/lookup/zip/age_nested.zip"


class LookupUnavailable(RuntimeError):
    """A lookup file the job needs is missing or unreadable."""


def _files(spark: SparkSession, tables_dir: str, table: str, path: str | None) -> DataFrame:
    files = read_table(spark, tables_dir, table)
    return files if path is None else files.where(F.col("path") == F.lit(path))


def parse_properties_lookup(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Java-style properties files as ``path, key, value``, last duplicate winning."""
    return properties(_files(spark, tables_dir, PROPERTIES_FILES, path))


def parse_kv_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed ``key:value`` lines of every file of the lookup directory."""
    return kv_directory_lines(read_table(spark, tables_dir, KV_DIRECTORY_FILES))


def last_value_per_lookup_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the value read last (path, then line order) and its line count."""
    return last_value_per_key(parse_kv_directory(spark, tables_dir), ["path", "line_no"])


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with different values across lines or files, and the winner."""
    return key_conflicts(parse_kv_directory(spark, tables_dir), ["path", "line_no"])


def zip_lookup_entries(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """File entries of the lookup archives (all, or the one at ``path``)."""
    return zip_entries(_files(spark, tables_dir, KV_ZIP_ARCHIVES, path))


def parse_kv_zip(spark: SparkSession, tables_dir: str, path: str | None = None,
                 report: str | None = None) -> DataFrame:
    """Untrimmed ``key:value`` lines of ZIP entries; unreadable archives reported.

    The entries are materialised once (reliable checkpoint) so the archives
    are unzipped a single time for both the lines and the report, which is
    written as a table of ``path, error`` rows.
    """
    entries = zip_lookup_entries(spark, tables_dir, path).checkpoint(eager=True)
    report = report or run_folder(spark, "unreadable_archives")
    bad = entries.where(F.col("error").isNotNull()).select("path", "error")
    write_table(bad, report, mode="overwrite")
    n_bad = spark.read.parquet(report).count()
    if n_bad:
        log.warning("%d unreadable archive(s); see %s", n_bad, report)
    return kv_zip_lines(entries)


def unreadable_lookup_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be opened: ``path, error``, one row each."""
    return (zip_lookup_entries(spark, tables_dir).where(F.col("error").isNotNull())
            .select("path", "error"))


def properties_key_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys set more than once in the same properties file.

    ``path, key, n_entries, n_values, winner``: how often the key appears,
    how many distinct values it takes and the one a reader ends up with.
    """
    entries = property_entries(read_table(spark, tables_dir, PROPERTIES_FILES))
    return (entries.groupBy("path", "key").agg(
                F.count(F.lit(1)).alias("n_entries"),
                F.count_distinct("value").alias("n_values"),
                F.max_by("value", F.col("entry_no")).alias("winner"))
            .where(F.col("n_entries") >= 2))


# ------------------------------------------------------------------ operands


def properties_value(spark: SparkSession, tables_dir: str, path: str, key: str) -> str | None:
    """The value of ``key`` in one properties file; None when the key is absent.

    Raises ``LookupUnavailable`` when the file itself is missing.
    """
    files = _files(spark, tables_dir, PROPERTIES_FILES, path)
    if files.select("path").limit(1).count() == 0:
        raise LookupUnavailable(f"properties file not found: {path}")
    row = properties(files).where(F.col("key") == F.lit(key)).select("value").first()
    return None if row is None else row["value"]


def kv_directory_value(spark: SparkSession, tables_dir: str, key: str) -> str | None:
    """The last value of ``key`` over the lookup directory, or None."""
    row = (last_value_per_lookup_key(spark, tables_dir)
           .where(F.col("key") == F.lit(key)).select("value").first())
    return None if row is None else row["value"]


def kv_zip_value(spark: SparkSession, tables_dir: str, path: str, key: str) -> str | None:
    """The last value of ``key`` in one archive (entry order, then line order).

    Raises ``LookupUnavailable`` when the archive is missing or unreadable.
    """
    entries = zip_lookup_entries(spark, tables_dir, path).checkpoint(eager=True)
    errors = entries.where(F.col("error").isNotNull()).select("error").first()
    if errors is not None:
        raise LookupUnavailable(f"archive {path} cannot be read: {errors['error']}")
    if _files(spark, tables_dir, KV_ZIP_ARCHIVES, path).select("path").limit(1).count() == 0:
        raise LookupUnavailable(f"archive not found: {path}")
    lines = kv_zip_lines(entries).where(F.col("key") == F.lit(key))
    row = last_value_per_key(lines, ["path", "entry_index", "line_no"]).select("value").first()
    return None if row is None else row["value"]


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the lookup tables; the tests run it on
# DuckDB and compare the rows with the jobs above.

KV_DIRECTORY_LINES_SQL = r"""
WITH files AS (SELECT path, string_split_regex(decode(content), '\r\n|\r|\n') AS lines FROM kv_dir_files),
numbered AS (SELECT path, i AS line_no, lines[i] AS line
             FROM files, LATERAL (SELECT unnest(range(1, len(lines) + 1)) AS i)),
parts AS (SELECT path, line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS p FROM numbered),
kv AS (
  SELECT path, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
  FROM parts WHERE len(p) >= 2)
"""

PARSE_KV_DIRECTORY_SQL = KV_DIRECTORY_LINES_SQL + "SELECT * FROM kv"

LAST_VALUE_PER_LOOKUP_KEY_SQL = KV_DIRECTORY_LINES_SQL + r"""
SELECT key, value, n_lines FROM (
  SELECT key, value, count(*) OVER (PARTITION BY key) AS n_lines,
         row_number() OVER (PARTITION BY key ORDER BY path DESC, line_no DESC) AS pos
  FROM kv)
WHERE pos = 1
"""

LOOKUP_KEY_CONFLICTS_SQL = KV_DIRECTORY_LINES_SQL + r""",
winners AS (SELECT key, value AS winner FROM (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY path DESC, line_no DESC) AS pos FROM kv)
  WHERE pos = 1)
SELECT k.key, count(DISTINCT value) AS n_values, count(DISTINCT path) AS n_files, w.winner,
       list_sort(list(DISTINCT value)) AS "values"
FROM kv k JOIN winners w USING (key)
GROUP BY k.key, w.winner HAVING count(DISTINCT value) >= 2
"""
