"""Classification, state flags, views and search over plain record tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.policy import with_policy


def classify(records: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Add ``t_mod``, ``t_spam`` and ``state`` to every record.

    ``thresholds`` of ``None`` applies the default policy to all types.
    """
    return with_policy(records, thresholds).withColumn("state", st.plain_state())


def state_flags(classified: DataFrame) -> DataFrame:
    """Three non-null booleans; exactly one is true per row."""
    return classified.withColumns(
        {
            "is_approved": F.col("state") == st.APPROVED,
            "is_unapproved": F.col("state") == st.UNAPPROVED,
            "is_spam": F.col("state") == st.SPAM,
        }
    )


def filter_view(records: DataFrame, view: str, thresholds: DataFrame | None = None) -> DataFrame:
    """Keep the records visible in ``view``; ``any`` keeps everything.

    The predicate is written on the raw scores rather than on a state label,
    so under the default policy it reaches the Parquet scan.
    """
    if view == "any":
        return records
    with_t = with_policy(records, thresholds)
    return with_t.where(st.view_predicate(view))


def search(records: DataFrame, view: str, criteria: Column, thresholds: DataFrame | None = None) -> DataFrame:
    """AND arbitrary field criteria (any boolean Column, ORs included) with a view."""
    return filter_view(records, view, thresholds).where(criteria)


def contains_ignore_case(column: str, phrase: str) -> Column:
    """Case-insensitive substring test; white space is compared as is."""
    return F.coalesce(F.lower(F.col(column)).contains(phrase.lower()), F.lit(False))


def available_actions(classified: DataFrame) -> DataFrame:
    """The commands a moderator is offered for each record, by its queue."""
    return classified.withColumn("actions", st.offered_actions())
