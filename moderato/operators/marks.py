"""Bulk moderator decisions: one command applied to every record it names.

Targets are de-duplicated keys; a target without a record does nothing.
Guards and order are ignored, so each mark is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions.states import plain_state
from moderato.sources.tables import KEY


def _new_scores(command: str):
    """(new spam score, new moderation score) for a hit; None keeps a score."""
    if command == "approve":
        return F.lit(0.0), F.col("t_mod")
    if command == "unapprove":
        return None, F.lit(0.0)
    if command == "isspam":
        return F.col("t_spam"), F.lit(0.0)
    if command == "isham":
        return F.lit(0.0), None
    raise ValueError(f"unknown mark {command!r}")


def mark(recs: DataFrame, targets: DataFrame, command: str, key: list[str] = KEY) -> DataFrame:
    """Apply ``command`` to every row of ``recs`` whose ``key`` is in ``targets``.

    ``recs`` carries ``t_mod`` and ``t_spam``. Adds ``hit`` and ``state``.
    The target keys are de-duplicated before the join, so a busy key costs
    one row; the left join keeps every record.
    """
    hits = targets.select(*key).dropDuplicates().withColumn("hit", F.lit(True))
    out = recs.join(hits, key, "left").withColumn("hit", F.coalesce(F.col("hit"), F.lit(False)))
    new_s, new_m = _new_scores(command)
    updates = {}
    if new_s is not None:
        updates["spam_score"] = F.when(F.col("hit"), new_s).otherwise(F.col("spam_score"))
    if new_m is not None:
        updates["moderation_score"] = F.when(F.col("hit"), new_m).otherwise(F.col("moderation_score"))
    return out.withColumns(updates).withColumn("state", plain_state())


def delete(recs: DataFrame, targets: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Remove every row whose key is in ``targets``; emits no state change."""
    return recs.join(targets.select(*key).distinct(), key, "left_anti")
