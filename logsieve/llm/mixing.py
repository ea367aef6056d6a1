"""Mixing sources to target weights.

The mix is a sequence of slots of equal word count.  A golden-ratio sequence,
mapped through the sources' cumulative shares, names the source of each slot,
so every stretch of the mix has nearly the target proportions.  Each source's
documents stand in a random but fixed order and are cut into blocks of one
slot's words; its n-th block fills its n-th slot.  A source whose target
exceeds its size starts over from its first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.positions import with_start
from logsieve.llm.tables import matched, with_row_key, with_text
from logsieve.llm.words import SPACES
from logsieve.sinks.tables import saved
from logsieve.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
_GOLDEN = (5 ** 0.5 - 1) / 2
_PARTS = 4096
_CELLS = 4096


def word_list(text: str = "text") -> Column:
    """The words of a text; empty for null."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACES + "+"), lambda w: w != "")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source_id, source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order (null
    last) get ``weights`` in turn and divide ``share`` times the total size.  A
    target never exceeds ``most_repeats`` times its source; what is cut off goes
    to the others by weight.  The table has one row per source.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    cap = F.col("source_size") * F.lit(float(most_repeats))
    found = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("source_id", F.row_number().over(every) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.col("source_id") % len(weights) + 1).cast("int")))
             .withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of cap per weight.  `level` is what one unit of weight gets
    # if all earlier ones are full; the first source that does not fill sets it for the rest.
    order = Window.orderBy("fill", "source_id")
    whole = Window.partitionBy()
    earlier = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    found = (found.withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
             .withColumn("level", (F.col("total") - earlier) / rest)
             .withColumn("level", F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(whole)))
    return found.select("source_id", "source", "source_size",
                        F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def slot_sources(sources: DataFrame, slot_words: int) -> DataFrame:
    """The schedule: ``source_id, block, slot`` - the source's ``block``-th slot in the mix."""
    spark = sources.sparkSession
    before = Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy())
    spans = (sources.where("target > 0")
             .select("source_id", (F.coalesce(F.sum("target").over(before), F.lit(0.0)) / total).alias("low"),
                     (F.col("target") / total).alias("width"))
             .withColumn("high", F.col("low") + F.col("width")))
    # Points and spans meet in equal cells of [0, 1), so the lookup is a plain equi-join.
    cells = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    words = sources.agg(F.sum("target")).first()[0] or 0.0
    low, high = F.col("slot") % (1 << 20), F.floor(F.col("slot") / (1 << 20))
    point = low * F.lit(_GOLDEN) + high * F.lit(_GOLDEN * (1 << 20) % 1)
    points = (spark.range(int(words // slot_words) + 1).withColumnRenamed("id", "slot")
              .withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * _CELLS)))
    slots = (points.join(cells, "cell").where("point >= low and point < high")
             .select("source_id", "slot", F.shiftright("slot", 16).alias("stretch"), F.lit(1).alias("one")))
    return with_start(slots, "source_id", "stretch", ["slot"], "one").select(
        "source_id", F.col("start").alias("block"), "slot")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_repeats: float = 2.0,
        slot_words: int = 1024, seed: int = 17) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``doc_id, row_key, source, size, source_size, target, taken, slots``.
    ``taken`` counts words, repeats included; a document at the end of its
    source's target can be taken in part (its first words).  ``slots`` says where
    each copy of it starts in the mix (null for copies not taken); slots beyond the
    schedule follow it.  Null sources form a source of their own; null or empty
    texts have size 0 and are never taken.
    """
    sized = saved(with_row_key(docs, "source", F.size(word_list()).cast("long").alias("size")), "document-sizes")
    sources = saved(source_targets(sized, weights, share, most_repeats), "source-targets")
    rank = F.xxhash64("doc_id", F.lit(seed))
    known = sources.withColumnRenamed("source", "known_source")
    placed = with_start(
        sized.join(known, sized["source"].eqNullSafe(known["known_source"])).drop("known_source")
        .withColumn("rank", rank).withColumn("part", F.pmod(F.shiftright("rank", 40), F.lit(_PARTS))),
        "source_id", "part", ["rank", "doc_id", "row_key", "size"], "size")
    quota = F.round("target").cast("long")
    rounds = range(int(-(-most_repeats // 1)))
    begin = F.col("round") * F.col("source_size") + F.col("start")
    pieces = (placed.withColumn("round", F.explode(F.array(*map(F.lit, rounds))))
              .withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), quota))
              .withColumn("block", F.explode_outer(F.when(F.col("end") > F.col("begin"), F.sequence(
                  F.floor(F.col("begin") / slot_words), F.floor((F.col("end") - 1) / slot_words)))))
              .withColumn("words", F.when(F.col("block").isNotNull(),
                                          F.least("end", (F.col("block") + 1) * slot_words)
                                          - F.greatest("begin", F.col("block") * slot_words))))
    slots = slot_sources(sources, slot_words)
    slot = F.coalesce("slot", F.lit(1 << 48) + F.col("block"))
    row = ["source_id", "part", "nth", "doc_id", "row_key", "source", "size", "source_size", "target"]
    return (pieces.join(slots, ["source_id", "block"], "left").groupBy(*row)
            .agg(F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"),
                 F.array(*[F.min(F.when(F.col("round") == r, slot)) for r in rounds]).alias("slots"))
            .drop("source_id", "part", "nth"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix as documents in the order of their slots, with the columns of ``docs``.

    Any long stretch of the result has nearly the target proportions.  A document
    taken twice gives two rows, each at its own slot.  One taken in part keeps its
    first words, joined by blanks, and ``n_chars`` follows.
    """
    copies = saved(mix(docs, **options).where("taken > 0")
                   .select("doc_id", "row_key", "taken", F.posexplode("slots").alias("copy", "slot"), "size")
                   .where(F.col("slot").isNotNull()), "copies")
    # Rows equal in id and text have a row each here already.
    if not copies.where("copy = 0").groupBy("doc_id", "row_key").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    found = matched(docs, copies, "inner")
    taken, copy, slot, size = found.columns[-4:]
    found = found.orderBy(slot, F.xxhash64("doc_id"), copy)
    words = F.least(F.col(size), F.col(taken) - F.col(copy) * F.col(size))
    first_words = F.array_join(F.slice(word_list(), 1, words.cast("int")), " ")
    return with_text(found, first_words, words < F.col(size)).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document, sources weighing 3, 1, 2 in turn."""
    found = mix(read_table(spark, tables_dir, "documents"), weights=WEIGHTS, share=1.5, most_repeats=2.0)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", F.get("slots", F.lit(0)).alias("first_slot"))
