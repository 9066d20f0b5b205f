"""Jobs that classify, filter and look up plain records.

Each job takes a session and ``root``, a folder with one Parquet file per
table, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderato.operators import classify as cl
from moderato.sources.tables import KEY, null_nan, read_table, records


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return cl.classify(records(spark, root), read_table(spark, root, "thresholds"))


def classify_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Every plain record labelled under its type's thresholds."""
    return _classified(spark, root).select("item_type", "id", "spam_score", "moderation_score", "state")


def classify_state(spark: SparkSession, root: str) -> DataFrame:
    """Every plain record labelled under the default thresholds."""
    return cl.classify(records(spark, root)).select("item_type", "id", "state")


def state_flags(spark: SparkSession, root: str) -> DataFrame:
    """Three non-null booleans per plain record."""
    return cl.state_flags(_classified(spark, root)).select(
        "item_type", "id", "is_approved", "is_unapproved", "is_spam"
    )


_VIEW_COLUMNS = ["item_type", "id", "created", "author_id", "spam_score", "moderation_score", "title", "body"]


def _view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """One view of the plain records.

    Copies of a record are equal in full, so the view is taken first: only its
    rows and columns are shuffled to drop the copies.
    """
    rows = cl.filter_view(read_table(spark, root, "submissions"), view, read_table(spark, root, "thresholds"))
    return null_nan(rows.select(*_VIEW_COLUMNS).dropDuplicates(KEY), "spam_score", "moderation_score")


def filter_approved(spark: SparkSession, root: str) -> DataFrame:
    """Approved plain records: the default view site readers see."""
    return _view(spark, root, "approved")


def filter_unapproved(spark: SparkSession, root: str) -> DataFrame:
    """Plain records awaiting review, unscored ones included."""
    return _view(spark, root, "unapproved")


def filter_spam(spark: SparkSession, root: str) -> DataFrame:
    """Plain records that are spam, whatever their moderation score."""
    return _view(spark, root, "spam")


def filter_any(spark: SparkSession, root: str) -> DataFrame:
    """Every plain record, state filtering switched off."""
    return cl.filter_view(records(spark, root), "any").select(
        "item_type", "id", "created", "spam_score", "moderation_score", "title", "body"
    )


def available_actions(spark: SparkSession, root: str) -> DataFrame:
    """Commands offered for each record by the queue it sits in."""
    return cl.available_actions(_classified(spark, root)).select("item_type", "id", "state", "actions")


def lookup_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Records named by any command, kept only if visible in the approved view."""
    keys = read_table(spark, root, "decisions").select(*KEY).distinct()
    return filter_approved(spark, root).join(keys, KEY, "left_semi").select(
        "item_type", "id", "created", "spam_score", "moderation_score", "title"
    )
