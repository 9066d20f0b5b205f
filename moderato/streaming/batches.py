"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

``foreachBatch`` may run a micro-batch again after a failure. Every batch
therefore writes into its own folder named by its batch id; a folder that
already holds a committed write (``_SUCCESS``) is left alone, so a retry never
duplicates rows, and readers take the newest committed batch. Nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def committed_batches(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed batch folder under ``base``."""
    if not exists(spark, base):
        return []
    fs, p = _fs(spark, base)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(_PREFIX) or not status.isDirectory():
            continue
        folder = str(status.getPath().toString())
        if committed(spark, folder):
            out.append((int(name[len(_PREFIX):].split(".")[0]), folder))
    return sorted(out)


def latest_batch(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """Folder of the newest committed batch (strictly before ``before``)."""
    found = [f for b, f in committed_batches(spark, base) if before is None or b < before]
    return found[-1] if found else None


def write_batch_once(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed.

    A folder left half-written by a stopped run is not touched; the retry
    writes beside it under a unique suffix.
    """
    spark = df.sparkSession
    for bid, folder in committed_batches(spark, base):
        if bid == batch_id:
            return folder
    target = batch_path(base, batch_id)
    if exists(spark, target):
        target = f"{target}.{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def new_rows(spark: SparkSession, rows: DataFrame, base: str, step: int) -> tuple[DataFrame, DataFrame | None]:
    """Log the rows whose ``seq`` no earlier step holds; return them and the log before them.

    Only the part of the log within the range of ``seq`` of ``rows`` is
    searched, which for rows in order is next to nothing.
    """
    before = [f for k, f in committed_batches(spark, base) if k < step]
    log = spark.read.schema(rows.schema).parquet(*before) if before else None
    if log:
        low, high = rows.agg(F.min("seq"), F.max("seq")).first()
        if low is not None:
            rows = rows.join(log.where(F.col("seq").between(low, high)).select("seq"), "seq", "left_anti").select(rows.columns)
    folder = write_batch_once(rows, base, step)
    return spark.read.schema(rows.schema).parquet(folder), log
