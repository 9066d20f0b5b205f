"""Where jobs put intermediate and final data.

Intermediate data (lineage cuts, stream checkpoints, staged batches) lives
under the shared folder named by the session's ``spark.checkpoint.dir``. A
session without one gets a fresh local folder only when it runs in local
mode; on a cluster the setting is required, because a machine-local folder
would not survive the loss of an executor.

Final datasets are always written to a new location: a job never writes
over its input and never removes a path it was given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if this is a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moderato-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert(current: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` replacing those of equal key.

    Write the result to a new location with ``write_dataset``; the rows that
    did not change are carried over by an anti join on the key.
    """
    return current.join(changed.select(*key), key, "left_anti").unionByName(changed, allowMissingColumns=True)
