"""Bring raw extracts into the moderated table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.sources.tables import KEY, null_nan

SCORE_COLUMNS = ("spam_score", "moderation_score")
# Value of a score column when a record type gains moderation.
SCORE_DEFAULT = 0.0


def attach_scores(df: DataFrame, item_type: str | None = None) -> DataFrame:
    """Make ``df`` a moderated table.

    Missing score columns are added with the default 0.0; existing score
    columns keep their values, NULLs included (only NaN becomes NULL). With
    ``item_type`` given, a constant ``item_type`` column is added too.
    """
    out = df
    if item_type is not None and "item_type" not in df.columns:
        out = out.withColumn("item_type", F.lit(item_type))
    for c in SCORE_COLUMNS:
        if c in out.columns:
            out = null_nan(out.withColumn(c, F.col(c).cast("double")), c)
        else:
            out = out.withColumn(c, F.lit(SCORE_DEFAULT))
    return out


def split_invalid_keys(df: DataFrame, key: list[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """(rows with a usable key, rows to quarantine: a NULL key or empty type)."""
    bad = F.lit(False)
    for k in key:
        bad = bad | F.col(k).isNull()
    if "item_type" in key:
        bad = bad | (F.col("item_type") == "")
    flagged = df.withColumn("_bad", bad)
    return flagged.where(~F.col("_bad")).drop("_bad"), flagged.where(F.col("_bad")).drop("_bad")
