"""Connected components of an undirected graph, as joins and group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.staging import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two integer columns in any direction; repeated edges, loops and
    rows with a null are harmless. Rounds of two steps shrink every component to
    a star around its smallest node: each node first hands its larger
    neighbours to the smallest one it knows, then its smaller neighbours. The
    number of rounds grows with the logarithm of a component's diameter. Each
    round ends in a written table.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = written(links.distinct(), "links")
    before = None
    while True:
        size = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if size == before:
            return links.select("node", F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = size
        around = links.union(links.select("low", "node"))
        smallest = around.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        handed = around.where("low > node").join(smallest, "node").select(F.col("low").alias("node"),
                                                                          F.col("least").alias("low"))
        handed = handed.distinct()
        smallest = handed.groupBy("node").agg(F.min("low").alias("least"))
        links = handed.join(smallest, "node").where("low > least").select(F.col("low").alias("node"), "least").union(
            smallest).toDF("node", "low").distinct()
        links = written(links, "links")
