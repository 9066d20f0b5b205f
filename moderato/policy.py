"""Moderation policy: per record type thresholds.

A record is spam when its spam score reaches ``t_spam``, otherwise approved
when its moderation score reaches ``t_mod``, otherwise unapproved. A type
without a policy row, or with a NULL or 0 threshold, uses the defaults. A
negative or non-finite threshold is rejected, because the moderator commands
reset scores to 0 and would no longer move a record between queues.

The policy table has one row per record type, so it is small; it is still
counted before it is broadcast, and joined by shuffle if it ever grows past
``BROADCAST_MAX_ROWS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thresholds used when a type names none.
DEFAULT_MODERATION_THRESHOLD = 1.0
DEFAULT_SPAM_THRESHOLD = 10.0

BROADCAST_MAX_ROWS = 100_000


class PolicyError(ValueError):
    """The thresholds table holds a negative or non-finite threshold."""


def _effective(col: str, default: float):
    c = F.col(col)
    return F.when(c.isNull() | (c == 0.0), F.lit(default)).otherwise(c)


def _invalid(col: str):
    c = F.col(col)
    return c.isNotNull() & ((c < 0.0) | F.isnan(c) | (F.abs(c) == float("inf")))


def policy_table(thresholds: DataFrame) -> DataFrame:
    """``item_type, t_mod, t_spam`` with defaults filled in."""
    return thresholds.select(
        "item_type",
        _effective("moderation_threshold", DEFAULT_MODERATION_THRESHOLD).alias("t_mod"),
        _effective("spam_threshold", DEFAULT_SPAM_THRESHOLD).alias("t_spam"),
    )


def checked_policy(thresholds: DataFrame) -> tuple[DataFrame, bool]:
    """Validate the thresholds and decide whether the policy may be broadcast.

    One small aggregate returns the row count and the number of bad rows;
    nothing but those two numbers reaches the driver.
    """
    stats = thresholds.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(
            (_invalid("moderation_threshold") | _invalid("spam_threshold")).cast("int")
        ).alias("bad"),
    ).first()
    if stats["bad"]:
        raise PolicyError(
            f"{stats['bad']} policy rows hold a negative or non-finite threshold"
        )
    return policy_table(thresholds), stats["n"] <= BROADCAST_MAX_ROWS


def default_policy(df: DataFrame) -> DataFrame:
    """Attach the default thresholds to every row."""
    return df.withColumns(
        {
            "t_mod": F.lit(DEFAULT_MODERATION_THRESHOLD),
            "t_spam": F.lit(DEFAULT_SPAM_THRESHOLD),
        }
    )


def with_policy(df: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Attach ``t_mod`` and ``t_spam`` for each row's ``item_type``.

    ``thresholds`` of ``None`` applies the defaults to every type. Matching is
    exact on ``item_type``; types without a row take the defaults.
    """
    df = df.drop("t_mod", "t_spam")
    if thresholds is None:
        return default_policy(df)
    policy, small = checked_policy(thresholds)
    side = F.broadcast(policy) if small else policy
    joined = df.join(side, "item_type", "left")
    return joined.withColumns(
        {
            "t_mod": F.coalesce(F.col("t_mod"), F.lit(DEFAULT_MODERATION_THRESHOLD)),
            "t_spam": F.coalesce(F.col("t_spam"), F.lit(DEFAULT_SPAM_THRESHOLD)),
        }
    )
