"""Connected components of a link table, as Spark joins.

Alternates two steps until the links no longer change.  Each replaces links by
links to the smallest node in reach, so paths shorten quickly and every
component ends as a star around its smallest node:

* *large star*: every larger neighbour of a node is linked to the smallest
  node among the node and its neighbours;
* *small star*: a node and its smaller neighbours are linked to the smallest
  of them.

The links of each pass are written to the shared folder, so a lost executor
costs one pass and no link ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.plans.workspace import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``[node, component]`` for every node that has a link to another node.

    ``component`` is the smallest node in reach.  Links to oneself, repeated
    links and links with a null end say nothing and are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    links = materialize(links.distinct(), "links")
    before = state(links)
    while before[0]:
        links = materialize(_small_star(_large_star(links).distinct()).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
