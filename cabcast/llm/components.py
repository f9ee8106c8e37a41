"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of
    ``links`` (``a``, ``b``); no rows for no links.

    Each round points every node at the smallest label among its neighbours and then at
    that label's own label, so the number of rounds follows the logarithm of the longest
    path.  Minima are combined before the shuffle, which keeps a node with very many links
    from landing in one task.
    """
    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
                  .distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("top"))
        moved = stored(lower.join(above, "component").select(
            "node", F.least("component", "top").alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
