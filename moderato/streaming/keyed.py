"""A keyed state table written as per-batch layers with periodic snapshots.

Each step writes one row per key it changed (``layer``); every
``compact_every`` steps the whole table is written again (``snapshot``).
The current row of a key is its row from the newest step, found with one
``max_by`` aggregation that Spark pre-aggregates in every task. Reads and
writes per step grow with the keys a batch touches and the layers since the
last snapshot, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.streaming import batches

COMPACT_EVERY = 8


def current(spark: SparkSession, base: str, key: list[str], empty: DataFrame, before: int | None = None) -> DataFrame:
    """The table as of the steps before ``before`` (all steps when ``None``)."""
    snaps = [(k, f) for k, f in batches.committed_batches(spark, f"{base}/snapshot") if before is None or k < before]
    start = snaps[-1][0] if snaps else -1
    frames = [spark.read.parquet(snaps[-1][1]).withColumn("_step", F.lit(start))] if snaps else []
    frames += [
        spark.read.parquet(f).withColumn("_step", F.lit(k))
        for k, f in batches.committed_batches(spark, f"{base}/layer")
        if k > start and (before is None or k < before)
    ]
    if not frames:
        return empty
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    if len(frames) == 1:
        return rows.drop("_step")
    cols = [c for c in empty.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), "_step").alias("_row"))
    return newest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def write_step(df: DataFrame, base: str, key: list[str], empty: DataFrame, step: int, compact_every: int = COMPACT_EVERY) -> None:
    """Write the changed rows of ``step``; every ``compact_every`` steps, a snapshot."""
    batches.write_batch_once(df.select(*empty.columns), f"{base}/layer", step)
    if step % compact_every == 0:
        table = current(df.sparkSession, base, key, empty, before=step + 1)
        batches.write_batch_once(table, f"{base}/snapshot", step)
