"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest_neighbour(links: DataFrame, below: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node among them and the node itself.

    Takes each node's larger neighbours, or with ``below`` its smaller ones and the node itself.
    """
    if below:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
    smallest = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    tied = sides.join(smallest, "node")
    if below:
        tied = tied.select("near", "root").union(smallest.select("node", "root"))
    else:
        tied = tied.where("near > node").select("near", "root")
    return tied.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node and root.

    ``links`` has two columns of equal type, a and b.  Links to smaller neighbours replace
    the given ones, by turns over larger and smaller neighbours, until every node is tied
    to the root of its component and nothing changes.  Each turn handles all links at once
    and ends in a checkpoint.  Nodes without a link to another node are left out.
    """
    links = links.toDF("a", "b").where("a != b").distinct().checkpoint()
    state = None
    while True:
        links = _to_smallest_neighbour(_to_smallest_neighbour(links, below=False), below=True).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.toDF("node", "root")
        state = found
