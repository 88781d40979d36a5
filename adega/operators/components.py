"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)``: for every id of ``links (a, b)``, the smallest id it can reach.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains halve.  Rounds go on until no label
    changes; each is checkpointed, so a lost executor costs one round at most.
    Null ends and self-links count for nothing.
    """
    links = links.where("a <> b").select("a", "b")
    both = links.union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("to"))
        ahead = labels.select(F.col("id").alias("to"), F.col("component").alias("next"))
        moved = lower.join(ahead, "to").select("id", "old", F.least("to", "next").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
