"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), "b"))).alias("end")).select("end.*")
    return ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high").count() == 0


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that can reach a smaller one; the component is the smallest.

    Alternates two contractions until every node is linked with its component only:
    neighbours above a node move to the node's smallest neighbour, then those below it do. The number of
    passes grows with the logarithm of the longest chain. A node with very many
    neighbours is reduced by a partial minimum and a join that adaptive execution
    can split; no component is ever held in one task. Links to NULL are dropped.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = saved(links, "links")
    while not _settled(links):
        both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        both = links.select(both.alias("link")).select("link.*")
        above = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        below = above.join(_nearest(above), "a")
        moved = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b"))))
        links = saved(below.select(moved.alias("link")).select("link.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node."""
    found = smallest_reachable(links)
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())
