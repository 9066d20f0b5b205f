"""Connected components of links between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.llm.common import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``item`` and ``component`` (the smallest item reachable) of every item in ``links`` (``a, b``).

    Labels spread to neighbours and follow their own labels, so the number of
    rounds grows with the logarithm of the longest chain. The join on a busy
    item reads one label for many links, which adaptive execution splits.
    """
    both = scratch.keep(links.unionAll(links.select("b", "a")).toDF("a", "b").distinct())
    labels = scratch.keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("near", "label").alias("next"), "label")
        # follow the label's own label, which halves the way to go
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("beyond"))
        moved = scratch.keep(
            lower.join(jump, "next", "left").select("a", F.least("next", "beyond").alias("new"), "label")
        )
        labels = moved.select("a", F.col("new").alias("label"))
        if moved.where(F.col("new") != F.col("label")).isEmpty():
            return labels.toDF("item", "component")
