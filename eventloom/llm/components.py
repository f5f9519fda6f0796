"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import materialise


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``(a, b)``: for every linked node its component's smallest node, that node itself left out.

    Alternates two steps until nothing changes: neighbours above a node move to the
    smallest neighbour, then those below it do. The number of links never grows, and
    no component is gathered in one place. Links may come in any direction and repeat.
    """
    current = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct())
    before, now = None, _state(current)
    while before != now:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = materialise(below.unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        before, now = now, _state(current)
    return current
