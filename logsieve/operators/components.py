"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.sinks.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (columns ``a``, ``b``); a component shares one root.

    In each round every vertex moves onto the neighbour with the smallest
    random rank (or stays), and links between vertices that moved together
    vanish.  About half of the vertices go per round, whatever the shape of the
    graph.  Only aggregates and joins on narrow rows are used; nothing is collected.
    """
    links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "links")
    roots = saved(links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                  .select("id", F.col("id").alias("root")), "roots")
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        both = links.union(links.select("b", "a"))
        moves = saved(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                      .select(F.col("a").alias("from"), F.least("best", rank("a"))["id"].alias("to")), "moves")
        for side in ("a", "b"):
            links = (links.join(moves.withColumnRenamed("from", side), side)
                     .drop(side).withColumnRenamed("to", side))
        links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
        roots = (roots.join(moves.withColumnRenamed("from", "root"), "root", "left")
                 .select("id", F.coalesce("to", "root").alias("root")))
    return roots
