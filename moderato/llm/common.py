"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.sources.writers import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later stages then neither recompute it nor depend on the executor that
    made it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, in a folder of their own that goes when the run ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_dir(spark, "scratch")
        self._made = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as Parquet and read it back; the result lasts as long as the run."""
        self._made += 1
        path = f"{self._folder}/{self._made}"
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def words_of(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def same_row(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Null-safe equality of ``columns``, for joining facts back to their rows."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition
