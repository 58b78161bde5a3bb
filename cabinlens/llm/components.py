"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b), root being its component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, and
    then its smaller ones, to its smallest neighbour.  The number of rounds grows with the
    logarithm of the component size, the number of edges never grows, and minima are
    combined before the shuffle, so a node with very many links is no hot spot.
    """
    links = work.keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.where("b > a").join(lowest, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        small = links.join(lowest, "a")
        links = work.keep(small.select("a", F.col("low").alias("b"))
                          .unionAll(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
