"""Jobs that turn raw extracts into clean moderated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators import classify as cl
from moderato.operators import queues as q
from moderato.operators.replay import Replay, replay_commands
from moderato.plans.decisions import write_replay
from moderato.sources import ingest
from moderato.sources.tables import plain_records, read_table
from moderato.sources.writers import write_dataset

GUESTBOOK_TYPE = "GuestbookEntry"

INGESTED_COLUMNS = [
    "item_type", "id", "created", "last_edited", "spam_score", "moderation_score", "author_id",
    "parent_id", "title", "body", "rating", "tags", "origin", "state",
]


def attach_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Guestbook entries as a moderated type with default scores.

    With ``out``, the scored table is written there as a new dataset.
    """
    entries = read_table(spark, root, "guestbook_entries").dropDuplicates(["id"])
    scored = ingest.attach_scores(entries, GUESTBOOK_TYPE).select(
        "item_type", "id", "created", "spam_score", "moderation_score", "author_name", "message"
    )
    if out is not None:
        write_dataset(scored, out)
    return scored


def _guestbook_replay(spark: SparkSession, root: str) -> Replay:
    """The guestbook's own command log on its entries, under the policy of their type."""
    entries = read_table(spark, root, "guestbook_entries").dropDuplicates(["id"])
    scored = ingest.attach_scores(entries, GUESTBOOK_TYPE)
    commands = read_table(spark, root, "guestbook_decisions").withColumn("item_type", F.lit(GUESTBOOK_TYPE))
    return replay_commands(cl.classify(scored, read_table(spark, root, "thresholds")), commands)


def moderate_guestbook(spark: SparkSession, root: str) -> DataFrame:
    """Guestbook entries after their command log, each with its place in the review queue it joined."""
    ranked = q.rank_in_groups(_guestbook_replay(spark, root).table, ["state"], q.QUEUE_ORDER)
    return q.with_page(ranked).select(
        "item_type", "id", "created", "spam_score", "moderation_score", "state", "position", "page", "author_name", "message"
    )


def run_moderate_guestbook(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the moderated entries, every column included, with outcomes, state changes and invalid commands."""
    return write_replay(_guestbook_replay(spark, root), out)


def _ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, root, "submissions")
    good, bad = ingest.split_invalid_keys(raw)
    table = cl.classify(plain_records(good), read_table(spark, root, "thresholds"))
    return table.select(*INGESTED_COLUMNS), bad


def ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Raw submissions as one clean row per record, with declared schema and state."""
    return _ingested(spark, root)[0]


def run_ingest_submissions(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the clean table partitioned by type, and the quarantined rows apart."""
    table, bad = _ingested(spark, root)
    return {
        "records": write_dataset(table, f"{out}/records", ["item_type"]),
        "quarantine": write_dataset(bad, f"{out}/quarantine"),
    }
