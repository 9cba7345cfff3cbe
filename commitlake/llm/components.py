"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for links ``a``, ``b``.

    Labels go to neighbours, and to the label's own label, which halves long chains.
    The loop ends when no label changes.
    """
    both = stage_table(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_low")).select(
        "node", F.least("node", "_low").alias("component"))
    while True:
        nearest = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("_nearest"))
        lower = stage_table(labels.join(nearest, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_nearest").alias("component")), "labels")
        onward = lower.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        labels = stage_table(lower.join(onward, "component").select(
            "node", "_old", F.least("component", "_next").alias("component")), "labels")
        if labels.filter(F.col("component") < F.col("_old")).isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
