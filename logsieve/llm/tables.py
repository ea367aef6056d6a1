"""Joins that carry decisions back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of id and text) and the named columns.

    Together the two identify a row even where ids repeat or are null; rows
    equal in both are copies.
    """
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), *columns)


def with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Replace ``text`` in the rows marked ``changed``, and let ``n_chars`` follow if there is one."""
    fresh = free_name(docs, "fresh_text")
    docs = docs.withColumn(fresh, F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length(fresh).cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return docs.withColumn("text", F.col(fresh)).drop(fresh)


def joined(rows: DataFrame, decisions: DataFrame, how: str = "left") -> DataFrame:
    """Join two tables on ``doc_id`` and ``row_key``, null ids included; the key columns stay once."""
    right = decisions.withColumnsRenamed({"doc_id": "other_id", "row_key": "other_key"})
    on = rows["doc_id"].eqNullSafe(right["other_id"]) & (rows["row_key"] == right["other_key"])
    return rows.join(right, on, how).drop("other_id", "other_key")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` starts with it."""
    while any(c.lower().startswith(name.lower()) for c in docs.columns):
        name += "_"
    return name


def matched(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with rows keyed by ``doc_id`` and ``row_key``; other columns of ``docs`` stay as they are.

    The columns of ``decisions`` beyond the key come back under their names
    prefixed with ``decided_`` (more underscores where a document column has
    that name already).
    """
    prefix = free_name(docs, "decided_")
    right = decisions.select(*[F.col(c).alias(prefix + c) for c in decisions.columns])
    on = (docs["doc_id"].eqNullSafe(right[prefix + "doc_id"])
          & (F.xxhash64(docs["doc_id"], docs["text"]) == right[prefix + "row_key"]))
    out = docs.join(right, on, how)
    return out if how in ("left_semi", "left_anti") else out.drop(prefix + "doc_id", prefix + "row_key")
