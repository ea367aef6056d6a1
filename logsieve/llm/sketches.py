"""Document fingerprints: bottom-k sketches of word shingles, in built-in column functions.

A sketch holds the ``k`` smallest distinct shingle hashes of a text, ascending.
The sketch of two parts together is the ``k`` smallest of both sketches, so
parts of a text or of a corpus can be sketched apart and merged.  Comparing two
sketches estimates how alike the shingle sets are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import free_name
from logsieve.llm.words import SPACES
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
#: Documents put in order together by one task.
STRETCH_DOCUMENTS = 5000
_HASH_BITS = 32


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Bottom-k sketch of a text's shingles; a shorter text is one shingle, one without words has none."""
    words = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    hashes = F.transform(F.split(words, SPACES + "+"), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - shingle_words, F.lit(0))),
                           lambda i: F.shiftrightunsigned(
                               F.xxhash64(*[F.get(h, i + j) for j in range(shingle_words)]), 64 - _HASH_BITS))
        return F.slice(F.sort_array(F.array_distinct(each)), 1, k)

    return F.when(words == "", F.array().cast("array<bigint>")).otherwise(_bound(hashes, shingles))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    return _bound(merge(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    return _bound(F.array_intersect(merge(a, b, k), a), lambda own: F.when(F.size(own) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(own, b)) / F.size(own)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) * F.lit(float(1 << _HASH_BITS)) / F.element_at(a, -1))


def as_text(a: Column) -> Column:
    """A sketch as lowercase hex, eight digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), _HASH_BITS // 4, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the column's value in the row with the next smaller ``doc_id``.

    The row with the smallest id gets the values of the one with the largest.
    Rows are ordered within stretches of the id range; only each stretch's first
    row is moved to its neighbour.  Null ids count as -1; rows with equal ids are
    ordered by the first column.
    """
    place, stretch, following, head = (free_name(docs, name) for name in ("place", "stretch", "following", "head"))
    docs = docs.withColumn(place, F.coalesce("doc_id", F.lit(-1)))
    low, high, count = docs.agg(F.min(place), F.max(place), F.count("*")).first()
    if not count:
        return docs.select("*", *[F.col(c).alias("next_" + c) for c in columns]).drop(place)
    width = max(1, -(-(high - low + 1) * STRETCH_DOCUMENTS // count))
    docs = docs.withColumn(stretch, F.floor((F.col(place) - low) / width))
    values = F.struct(*columns)
    firsts = docs.groupBy(stretch).agg(F.max(place).alias(place))
    downward = Window.orderBy(F.desc(stretch))
    # Written first, so that Spark knows this table's size and need not shuffle the texts to find a few rows.
    links = saved(firsts.select(place, F.coalesce(
        F.lag(stretch).over(downward), F.min(stretch).over(Window.partitionBy())).alias(stretch)), "stretches")
    heads = docs.drop(stretch).join(links, place).groupBy(stretch).agg(F.min(values).alias(head))
    inside = Window.partitionBy(stretch).orderBy(F.desc(place), *columns)
    rows = docs.withColumn(following, F.lead(values).over(inside)).join(heads, stretch)
    rows = rows.withColumn(following, F.coalesce(following, head))
    return rows.select("*", *[F.col(following)[c].alias("next_" + c) for c in columns]).drop(
        place, stretch, following, head)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced by the next document's start."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("own", sketch(F.col("text"))), ["text", "own"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = (pairs.select("doc_id", "own", "next_own", F.length("text").cast("long").alias("n_chars"),
                          edited.alias("edited"))
             .withColumn("changed", sketch(F.col("edited"))))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("distinct_shingles"))
