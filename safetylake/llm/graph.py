"""Connected components by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safetylake.llm.frames import cut


def _attach_to_smallest_neighbour(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Rewire each node's neighbours to the smallest node around it.

    ``only_larger`` moves the neighbours above the node (both edge directions are looked at);
    otherwise those below it, and the node itself.
    """
    if only_larger:
        edges = edges.union(edges.select("b", "a"))
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    if only_larger:
        smallest = smallest.withColumn("m", F.least("node", "m"))
        moved = edges.where("b > a").join(smallest, F.col("a") == F.col("node"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (edges.join(smallest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns, any sortable type).

    ``component`` is the smallest node reachable. Edges are undirected; edges with a null end
    and loops are ignored, so nodes without a real edge are absent. Nodes are repeatedly hung
    on their smallest neighbour, first those above each node and then those below, until every
    tree is a star: a number of rounds that grows with the logarithm of the longest chain.
    Only minimums are aggregated, so a node with very many edges is combined before it is
    shuffled, and each round is stored before the next begins.
    """
    left, right = edges.columns[:2]
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = cut(edges.where("a != b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        stars = _attach_to_smallest_neighbour(edges, only_larger=True)
        edges = cut(_attach_to_smallest_neighbour(stars, only_larger=False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
