"""Session settings the jobs are designed for.

``recommended_conf`` returns Spark settings for a cluster run over
``input_bytes`` of moderation tables: adaptive execution with runtime
skew-join splitting and partition coalescing, shuffle partitions sized so
that each holds about ``partition_bytes``, scan splits of the same size, and
UTC as the session time zone (jobs compute UTC days and instants
independently of it, but timestamps then print as stored). The checkpoint
folder must be shared by all executors; it is required, not defaulted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int, checkpoint_dir: str, partition_bytes: int = DEFAULT_PARTITION_BYTES) -> dict[str, str]:
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }


def builder(input_bytes: int, checkpoint_dir: str, app_name: str = "moderato") -> SparkSession.Builder:
    """A session builder carrying ``recommended_conf``."""
    b = SparkSession.builder.appName(app_name)
    for k, v in recommended_conf(input_bytes, checkpoint_dir).items():
        b = b.config(k, v)
    return b
