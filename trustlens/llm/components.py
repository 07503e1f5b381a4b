"""Connected components of large, sparse link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each round, every node takes the smallest component among its neighbours
    and then that component's own component, so labels travel twice as far with
    every round. Rounds are written to the shared work folder.
    """
    both = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                       .union(links.select("b", "a")))
    labels = materialize(both.groupBy("node").agg(F.min("other").alias("near")).select(
        "node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        after = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        new = materialize(hooked.join(after, "step").select(
            "node", F.least("step", "jump").alias("component"), "old"))
        labels = new.select("node", "component")
        if new.where(F.col("component") != F.col("old")).isEmpty():
            return labels
