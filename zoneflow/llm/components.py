"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.

    ``links`` holds pairs a, b of longs.  Each round points every node at the
    smallest label around it and then at that label's own label, so the number
    of rounds grows with the logarithm of a component's width.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        roots = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = nearer.join(roots, "root", "left").select("node", "before", F.coalesce("next", "root").alias("root"))
        moved = saved(moved)
        labels = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return labels
