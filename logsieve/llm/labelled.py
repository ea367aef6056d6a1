"""Labelled documents to learn from, and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a model is fitted on; bounds the one task that fits it.
TRAINING_DOCUMENTS = 20_000


def id_remainder(divisor: int) -> Column:
    """Remainder of the id's checksum: a fixed random part of the documents. Null ids count as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``rank, label, bytes`` of labelled documents outside fold 0 of 5, in one partition and random order.

    At most ``most`` labels are used, chosen by a hash of the id; ids labelled
    twice count once, with their larger label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (id_remainder(5) != 0))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .withColumn("rank", F.xxhash64("doc_id", F.lit(5))).orderBy("rank", "doc_id").limit(most))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    return (texts.join(F.broadcast(chosen), "doc_id").select("rank", "label", "bytes")
            .repartition(1).sortWithinPartitions("rank"))
