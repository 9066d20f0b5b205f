"""Jobs that build review queues, pages and backlog figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.operators import classify as cl
from moderato.operators import queues as q
from moderato.plans.states import _classified
from moderato.sources.tables import records, read_table
from moderato.sources.writers import write_dataset

# Instant from which pending waits are measured: 2026-01-01T00:00:00Z, in
# microseconds since the epoch (independent of the session time zone).
WAIT_REFERENCE_MICROS = 1_767_225_600_000_000

# The phrase the review-queue search looks for.
SEARCH_PHRASE = "click here"

# Page requested by the clamped-page job.
REQUESTED_PAGE = 25


def queue_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 0 of every type's unapproved queue: the four longest-waiting records."""
    return q.page(_classified(spark, root), st.UNAPPROVED, 0).select(
        "item_type", "position", "id", "created", "spam_score", "moderation_score"
    )


def queue_page_info(spark: SparkSession, root: str) -> DataFrame:
    """Rows and pages of every queue, and whether paging controls show."""
    return q.page_info(_classified(spark, root)).select(
        "item_type", "state", "total_rows", "total_pages", "more_than_one_page", "has_next_after_first"
    )


def queue_page_clamped(spark: SparkSession, root: str) -> DataFrame:
    """Page 25 of every queue, stepped back to the last page that exists."""
    return q.clamped_page(_classified(spark, root), REQUESTED_PAGE).select(
        "item_type", "state", "page", "position", "id", "created"
    )


def queue_all_types(spark: SparkSession, root: str) -> DataFrame:
    """One unapproved queue across all plain types, numbered and paged."""
    return q.merged_queue(_classified(spark, root)).select("position", "page", "item_type", "id", "created")


def review_queues(spark: SparkSession, root: str) -> DataFrame:
    """Every queue in full, in review order, with positions and pages."""
    return q.full_queues(_classified(spark, root)).select(
        "item_type", "state", "position", "page", "id", "created", "author_id", "title", "body"
    )


def export_review_queues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every queue, partitioned by type and state, to the new folder ``out``."""
    df = review_queues(spark, root)
    if out is not None:
        write_dataset(df, out, ["item_type", "state"])
    return df


def search_submissions(spark: SparkSession, root: str, phrase: str = SEARCH_PHRASE) -> DataFrame:
    """Unapproved records whose body contains ``phrase``, ignoring case, in review order."""
    hits = _classified(spark, root).where(
        (F.col("state") == st.UNAPPROVED) & cl.contains_ignore_case("body", phrase)
    )
    return q.rank_in_groups(hits, ["item_type"], q.QUEUE_ORDER).select(
        "item_type", "id", "position", "created", "body"
    )


def _pending(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).where(F.col("state") == st.UNAPPROVED)


def _wait_micros(col: str):
    return (F.lit(WAIT_REFERENCE_MICROS) - F.unix_micros(F.col(col))).cast("long")


def pending_age_by_queue(spark: SparkSession, root: str) -> DataFrame:
    """Per type: records awaiting review and how long the oldest has waited."""
    agg = _pending(spark, root).groupBy("item_type").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("created").alias("oldest_created"),
        F.max("created").alias("newest_created"),
    )
    return agg.withColumn(
        "oldest_wait_seconds",
        F.floor(_wait_micros("oldest_created") / 1_000_000).cast("long"),
    )


def queue_refill(spark: SparkSession, root: str) -> DataFrame:
    """Records newly on page 0 of each unapproved queue once the command log is applied."""
    from moderato.plans.decisions import moderated_table

    thresholds = read_table(spark, root, "thresholds")
    before = q.page(cl.classify(records(spark, root), thresholds), st.UNAPPROVED, 0)
    after = q.page(cl.classify(moderated_table(spark, root), thresholds), st.UNAPPROVED, 0)
    return q.refill(before, after).select("item_type", "id", "position", "created")


def queue_backlog_after_log(spark: SparkSession, root: str) -> DataFrame:
    """Per queue: records before and after the whole command log, and the change.

    Shows how far the log drains (or fills) each review queue; records the
    log deletes leave their queue.
    """
    from moderato.plans.decisions import moderated_table

    thresholds = read_table(spark, root, "thresholds")
    before = cl.classify(records(spark, root), thresholds).groupBy("item_type", "state").agg(
        F.count(F.lit(1)).alias("records_before")
    )
    after = cl.classify(moderated_table(spark, root), thresholds).groupBy("item_type", "state").agg(
        F.count(F.lit(1)).alias("records_after")
    )
    out = before.join(after, ["item_type", "state"], "full").fillna(0, ["records_before", "records_after"])
    return out.select(
        "item_type",
        "state",
        F.col("records_before").cast("long").alias("records_before"),
        F.col("records_after").cast("long").alias("records_after"),
        (F.col("records_after") - F.col("records_before")).cast("long").alias("change"),
    )
