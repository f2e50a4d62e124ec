"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from posada.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has two columns, the ends of each link.  Returns ``node`` and ``root`` for
    every node that is not its component's smallest.  Alternates two steps until each
    component is a star around its smallest node: each node passes its smallest neighbour
    on to its larger neighbours, then to its smaller ones.  The links never grow in number,
    and a node with very many links is only ever reduced to a minimum, never gathered.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    low, high = F.least(a, b), F.greatest(a, b)
    stars = links.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("root"))
    both_ways = F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))
    smaller = F.when(F.col("root") < F.col("node"), F.col("root"))
    # Neither a node between two others nor one with two smaller neighbours is part of a star.
    unsettled = F.col("low") < F.greatest("highest_smaller", F.when(F.col("has_larger"), F.col("node")))
    while True:
        stars = stars.checkpoint()
        seen = Observation()
        smallest = (stars.select(F.inline(both_ways)).groupBy("node")
                    .agg(F.least(F.min("root"), F.col("node")).alias("low"), F.max(smaller).alias("highest_smaller"),
                         F.max(F.col("root") > F.col("node")).alias("has_larger"))
                    .observe(seen, F.count_if(unsettled).alias("unsettled")).select("node", "low").checkpoint())
        if not seen.get["unsettled"]:
            return smallest.where("low < node").withColumnRenamed("low", "root")
        larger = (stars.select(F.col("root").alias("node"), F.col("node").alias("far"))
                  .join(smallest, "node").select(F.col("far").alias("node"), F.col("low").alias("root")))
        smallest = larger.groupBy("node").agg(F.min("root").alias("low"))
        # One of a node's links leads to the smallest already; it stays, and stands for the node itself.
        moved = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root"))
        stars = larger.join(smallest, "node").select(moved.alias("node"), F.col("low").alias("root")).distinct()
