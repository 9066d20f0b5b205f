"""Versioned records: Live, Stage and the views over them.

A versioned record keeps every version in its history. Its **Stage** version
is the highest version number; its **Live** version is the highest version
whose plain state is approved. Versions are ordered by number only, never by
edit time. A record is *pending* when it has no Live version or its Stage
version is newer.

Live and Stage are computed in one aggregation per record with ``max_by``,
which Spark pre-aggregates in every map task, so even a record with a huge
history contributes one partial row per task to the shuffle. Where texts are
wanted, ``published_rows`` fetches them after the versions have been picked.

When Live and Stage come from the same history under the same policy, the
versioned views are simple tests of the Stage row's plain state:
``approved_if_latest`` is a Stage row that is approved (then Live equals
Stage), ``unapproved`` a Stage row that is unapproved and ``spam`` one that
is spam. ``views_from_snapshots`` gives the general join form for stored
snapshots that may be stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.policy import with_policy
from moderato.sources.tables import KEY, VERSION_KEY

LIVE = "Live"
STAGE = "Stage"


def classify_versions(history: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Every version with ``t_mod``, ``t_spam`` and its plain ``state``."""
    return with_policy(history, thresholds).withColumn("state", st.plain_state())


def snapshots(classified: DataFrame) -> DataFrame:
    """One row per record: ``stage`` and ``live`` structs (``live`` may be NULL)."""
    payload = [c for c in classified.columns if c not in KEY]
    row = F.struct(*payload)
    approved_version = F.when(F.col("state") == st.APPROVED, F.col("version"))
    return classified.groupBy(*KEY).agg(
        F.max_by(row, "version").alias("stage"),
        F.max_by(row, approved_version).alias("live"),
    )


def published_rows(history: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Live and Stage rows with every column of ``history`` and a ``stage`` column.

    The versions are picked by number and scores alone; texts are fetched for
    the picked versions only, in one join for both stages.
    """
    scores = classify_versions(history.select(*VERSION_KEY, "spam_score", "moderation_score"), thresholds)
    newest = scores.groupBy(*KEY).agg(
        F.max(F.when(F.col("state") == st.APPROVED, F.col("version"))).alias(LIVE), F.max("version").alias(STAGE)
    )
    picked = newest.unpivot(KEY, [LIVE, STAGE], "stage", "version").where(F.col("version").isNotNull())
    return history.join(picked, VERSION_KEY)


def stage_rows(snap: DataFrame) -> DataFrame:
    return snap.select(*KEY, "stage.*")


def live_rows(snap: DataFrame) -> DataFrame:
    return snap.where(F.col("live").isNotNull()).select(*KEY, "live.*")


def flags(snap: DataFrame) -> DataFrame:
    """Stage and Live version numbers and the two has-version flags."""
    live_v = F.col("live.version")
    stage_v = F.col("stage.version")
    return snap.select(
        *KEY,
        stage_v.alias("stage_version"),
        live_v.alias("live_version"),
        live_v.isNotNull().alias("has_approved_version"),
        (live_v.isNull() | (stage_v > live_v)).alias("has_unapproved_version"),
    )


def view(snap: DataFrame, name: str) -> DataFrame:
    """Rows of a versioned view: Live rows for the approved views, else Stage."""
    if name == "approved":
        return live_rows(snap)
    stage = stage_rows(snap)
    if name == "any":
        return stage
    if name == "approved_if_latest":
        return stage.where(F.col("state") == st.APPROVED)
    if name == "unapproved":
        return stage.where(F.col("state") == st.UNAPPROVED)
    if name == "spam":
        return stage.where(F.col("state") == st.SPAM)
    raise ValueError(f"unknown view {name!r}; expected one of {st.VIEWS}")


def views_from_snapshots(live: DataFrame, stage: DataFrame, name: str) -> DataFrame:
    """Views over stored Live and Stage tables, which may be stale.

    ``stage`` carries ``spam_score`` and ``t_spam``. Joins are semi and anti
    joins on the record key, so no row is repeated.
    """
    l = live.select(*KEY, F.col("version").alias("_live_version"))
    if name == "approved":
        return live
    if name == "any":
        return stage
    if name == "approved_if_latest":
        s = stage.select(*KEY, F.col("version").alias("_stage_version"))
        return live.join(s, KEY, "left_semi").join(
            s.join(l, KEY).where(F.col("_stage_version") > F.col("_live_version")).select(*KEY),
            KEY,
            "left_anti",
        )
    pending = stage.join(l, KEY, "left").where(
        F.col("_live_version").isNull() | (F.col("version") > F.col("_live_version"))
    ).drop("_live_version")
    if name == "unapproved":
        return pending.where(st.not_spam())
    if name == "spam":
        return pending.where(st.is_spam())
    raise ValueError(f"unknown view {name!r}; expected one of {st.VIEWS}")


def latest_matching(history: DataFrame, condition) -> DataFrame:
    """Per record, its highest version passing ``condition`` (tested first)."""
    payload = [c for c in history.columns if c not in KEY]
    return (
        history.where(condition)
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*payload), "version").alias("_row"))
        .select(*KEY, "_row.*")
    )


def with_parts(versions: DataFrame, parts: DataFrame, how: str = "left") -> DataFrame:
    """Whole versions: base rows joined to their subclass part rows."""
    part_cols = [c for c in parts.columns if c not in VERSION_KEY]
    return versions.join(parts.select(*VERSION_KEY, *part_cols), VERSION_KEY, how)


def published(snap: DataFrame, columns: list[str]) -> DataFrame:
    """Live and Stage rows stacked, with a ``stage`` column."""
    live = live_rows(snap).select(F.lit(LIVE).alias("stage"), *columns)
    stage = stage_rows(snap).select(F.lit(STAGE).alias("stage"), *columns)
    return live.unionByName(stage)
