"""Connected components of a link table, by rounds of joins (alternating large and small stars)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids, each linked id as `node` with the smallest id that it reaches as `component`.

    Direction, repeated links and links of an id to itself do not matter.
    Each round keeps at most as many links as there were and brings every node
    nearer to its smallest; a round's links are written to the checkpoint
    folder, and the driver sees only their count and checksum.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = links.where("a <> b").select(high, low).distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if mark == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = mark
        # Every larger neighbour of a node is linked to the node's smallest neighbour instead.
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # Then every smaller neighbour, and the node itself, to the smallest.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = moved.union(least.select("high", "least")).distinct().checkpoint()
