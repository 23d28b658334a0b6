"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.text import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every end of ``edges (a, b)``; the label is the smallest node of the component.

    Every round takes the smallest label among neighbours and then follows
    labels of labels, so the rounds grow with the logarithm of path lengths.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = stored(both, "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        seen = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(seen, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = stored(lower, "labels")
        up = lower.select(F.col("node").alias("parent"), F.col("label").alias("above"))
        new = stored(lower.join(up, F.col("label") == F.col("parent")).select("node", "old", F.least("label", "above").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels
