"""Templates of messages that differ only in their variable parts.

A word is part of a template where many messages have it at the same place.  This
depends on counts over all messages only, so any partitioning gives the same
templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAPS = r"[ \t\r\n,:]+"
#: The words at a place are first counted in so many sets.
_SETS = 1 << 12


def words(text: Column) -> Column:
    """The words of a message, cut at white space, commas and colons."""
    return F.filter(F.split(text, _GAPS), lambda w: w != "")


def common_places(placed: DataFrame, sizes: DataFrame, group: str, one_in: int) -> DataFrame:
    """The rows of ``placed`` (``group, place, word``) without most of those whose word is rare at its place.

    Words are dealt into sets by their hash.  Where a whole set is in too few messages,
    so is each of its words.  At a place, at most ``one_in`` sets are left, so numbers and
    ids, of which every message has new ones, need no count each.
    """
    placed = placed.withColumn("word_set", F.pmod(F.xxhash64("word"), F.lit(_SETS)))
    common = (placed.groupBy(group, "place", "word_set").agg(F.count("*").alias("times")).join(sizes, group)
              .where(F.col("times") * one_in >= F.col("messages")).select(group, "place", "word_set"))
    return placed.join(F.broadcast(common), [group, "place", "word_set"], "left_semi").select(group, "place", "word")


def with_template(messages: DataFrame, group: str, text: str = "text", one_in: int = 50) -> DataFrame:
    """Add ``template`` to ``messages``: its words with every run of variable ones replaced by ``*``.

    A word is fixed at its place if at least one in ``one_in`` messages of the same
    ``group`` has exactly that word there.  So at most ``one_in`` words are fixed at a
    place, and the fixed words of a group are few enough to go to every task.
    ``group`` is never null; a text without words has an empty template.
    """
    cut = messages.withColumn("said", words(F.col(text)))
    placed = cut.select(group, F.posexplode("said").alias("place", "word"))
    sizes = messages.groupBy(group).agg(F.count("*").alias("messages"))
    fixed = (common_places(placed, sizes, group, one_in).groupBy(group, "place", "word").agg(F.count("*").alias("times")).join(sizes, group)
             .where(F.col("times") * one_in >= F.col("messages"))
             .groupBy(group, "place").agg(F.collect_set("word").alias("known"))
             .groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("place", "known"))).alias("fixed")))
    marked = F.transform("said", lambda w, i: F.when(F.coalesce(F.array_contains(F.try_element_at("fixed", i), w), F.lit(False)), w))
    # Of a run of variable words only the first stays, as '*'.
    shown = F.filter("marked", lambda w, i: w.isNotNull() | (i == 0) | F.get("marked", i - 1).isNotNull())
    return (cut.join(fixed, group, "left").withColumn("marked", marked)
            .withColumn("template", F.array_join(shown, " ", "*")).drop("said", "fixed", "marked"))
