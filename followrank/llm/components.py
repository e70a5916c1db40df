"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``): the smallest node that links lead to.

    Each step takes over the smallest label among neighbours and then the label
    of that label, so that the steps grow with the logarithm of the longest path.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("b"), "component"), "b").select(F.col("a").alias("node"), "component")
        least = heard.unionByName(labels).groupBy("node").agg(F.min("component").alias("component"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = stored(least.join(onward, "component").select("node", F.least("component", "next").alias("component")), "labels")
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").where("component != old")
        if changed.isEmpty():
            return new
        labels = new
