"""Monitoring reports over plain records and the command log.

Exact counts are plain aggregations with map-side partial aggregation. The
``approx_*`` reports use bounded-memory sketches (HyperLogLog++, the
Greenwald-Khanna quantile summary and Misra-Gries summaries) whose error bounds are
stated per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.plans.queues import _wait_micros
from moderato.plans.states import _classified
from moderato.sources.tables import KEY, distinct_commands, read_table, records

# Distinct-author estimates are exact below this many authors per queue.
EXACT_DISTINCT_BELOW = 100
# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Rank error of the quantile summary: 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def author_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per author: plain records in each state and in total."""
    c = _classified(spark, root).where(F.col("author_id").isNotNull())
    return c.groupBy("author_id").agg(
        *[F.count(F.when(F.col("state") == s, True)).alias(s) for s in st.STATES],
        F.count(F.lit(1)).alias("total"),
    ).select("author_id", "approved", "unapproved", "spam", "total")


def daily_intake_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plain records by UTC creation day, type and current state."""
    c = _classified(spark, root)
    return c.groupBy(st.utc_day("created").alias("day"), "item_type", "state").agg(
        F.count(F.lit(1)).alias("records")
    )


def approx_distinct_authors_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors per queue, within a few percent, exact for small queues.

    Every queue gets a HyperLogLog++ estimate (one pass, fixed memory per
    queue). Queues whose estimate is small are then counted exactly, from
    their de-duplicated (queue, author) pairs only, so the exact pass moves a
    bounded number of rows.
    """
    q = ["item_type", "state"]
    pairs = _classified(spark, root).where(F.col("author_id").isNotNull()).select(*q, "author_id")
    queues = _classified(spark, root).select(*q).distinct()
    est = pairs.groupBy(*q).agg(F.approx_count_distinct("author_id", DISTINCT_RSD).alias("_approx"))
    small = est.where(F.col("_approx") < 2 * EXACT_DISTINCT_BELOW).select(*q)
    exact = (
        pairs.join(F.broadcast(small), q, "left_semi")
        .dropDuplicates()
        .groupBy(*q)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = queues.join(est, q, "left").join(exact, q, "left")
    authors = F.coalesce(F.col("_exact"), F.col("_approx"), F.lit(0)).cast("long")
    return out.select(*q, authors.alias("authors"))


def approx_pending_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile wait of each type's unapproved records."""
    c = _classified(spark, root).where(F.col("state") == st.UNAPPROVED)
    wait = F.floor(_wait_micros("created") / 1_000_000).cast("long")
    q = F.percentile_approx(wait, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = c.groupBy("item_type").agg(F.count(F.lit(1)).alias("pending"), q.alias("_q"))
    return agg.select(
        "item_type",
        "pending",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _target_counts(spark: SparkSession, root: str) -> DataFrame:
    return distinct_commands(read_table(spark, root, "decisions")).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("commands")
    )


def command_target_hotspots(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` records drawing the most distinct commands, with their share."""
    counts = _target_counts(spark, root)
    total = counts.agg(F.sum("commands")).first()[0] or 0
    # A global top-k: every task keeps its own top rows before the final merge,
    # so the ranking window below sees at most ``top`` rows.
    ranked = counts.orderBy(F.desc("commands"), "item_type", "id").limit(top)
    w = Window.orderBy(F.desc("commands"), "item_type", "id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_type",
        "id",
        "commands",
        (F.col("commands") / F.lit(float(total) if total else None)).alias("share"),
    )


def approx_top_targets(spark: SparkSession, root: str, support: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Records drawing at least ``support`` of all commands, in one bounded pass.

    Each task keeps a Misra-Gries summary of at most ``1/epsilon`` counters
    over its commands; the summaries are mergeable, so summing them per key
    gives counts that undercount by at most ``epsilon * N``. Keys whose merged
    count reaches ``(support - epsilon) * N`` are reported: every record with
    at least ``support * N`` commands is among them, and none with fewer than
    ``(support - 2 * epsilon) * N``.
    """
    from moderato.operators.sketches import misra_gries

    cmds = distinct_commands(read_table(spark, root, "decisions")).select(*KEY)
    n = cmds.count()
    summary = misra_gries(cmds, KEY, int(round(1 / epsilon)))
    merged = summary.groupBy(*KEY).agg(F.sum("_count").alias("commands"))
    return merged.where(F.col("commands") >= F.lit((support - epsilon) * n)).select(*KEY, "commands")


def author_spam_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per author and week of creation: new records, how many ended as spam or deleted after the command log."""
    from moderato.plans.decisions import moderated_table

    new = records(spark, root).select(*KEY, "author_id", "created").where(F.col("author_id").isNotNull())
    ended = moderated_table(spark, root).select(*KEY, "state")
    day = st.utc_day("created")
    week = F.date_sub(day, F.weekday(day)).alias("week")
    spam = F.count(F.when(F.col("state") == st.SPAM, True))
    return new.join(ended, KEY, "left").groupBy("author_id", week).agg(
        F.count(F.lit(1)).alias("records"),
        spam.alias("spam"),
        F.count(F.when(F.col("state").isNull(), True)).alias("deleted"),
        (spam / F.count(F.lit(1))).alias("spam_share"),
    )
