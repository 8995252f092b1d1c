"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassline.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of the same type, one row per undirected link; repeated links
    and links of a node with itself change nothing, links with a null are left out. Returns
    ``node, root``, one row for every node with a link to another.

    Alternates two contractions until nothing changes, in a number of rounds that grows
    with the logarithm of the longest path: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Both are a minimum per node and a join, so a
    node with very many links is not gathered in one task. Each round is stored.
    """
    a, b = links.columns
    edges = store(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        ways = edges.unionByName(edges.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        lowest = (ways.groupBy("node").agg(F.min("root").alias("low"))
                  .select("node", F.least("node", "low").alias("low")))
        up = (ways.join(lowest, "node").where("root > node")
              .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        up = store(up, "links")
        lowest = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(lowest, "node").where("root != low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        edges = store(down.unionByName(lowest.withColumnRenamed("low", "root")).distinct(),
                      "links")
    return edges


def _signature(edges: DataFrame):
    """A count and a checksum that change whenever the set of links changes."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
