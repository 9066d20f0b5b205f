"""Jobs that apply moderator decisions to plain records.

Bulk marks apply one command to every record it names, ignoring guards and
order. The command-log replay applies commands one at a time per record, in
``seq`` order, with their queue guards; its outcomes and state changes feed
the reports below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.operators import classify as cl
from moderato.operators import marks
from moderato.operators.replay import DEFAULT_CHUNK, Replay, replay_commands
from moderato.sources.tables import KEY, VERSIONED_TYPES, distinct_commands, read_table, records
from moderato.sources.writers import upsert, write_dataset


def _policy_records(spark: SparkSession, root: str) -> DataFrame:
    return cl.classify(records(spark, root), read_table(spark, root, "thresholds"))


def plain_commands(spark: SparkSession, root: str) -> DataFrame:
    """Command log rows aimed at plain (unversioned) record types."""
    return read_table(spark, root, "decisions").where(~F.col("item_type").isin(*VERSIONED_TYPES))


def plain_replay(spark: SparkSession, root: str, chunk_size: int = DEFAULT_CHUNK) -> tuple[DataFrame, Replay]:
    recs = _policy_records(spark, root)
    return recs, replay_commands(recs, plain_commands(spark, root), chunk_size)


def moderated_table(spark: SparkSession, root: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The plain table after the whole log, payload columns included."""
    return plain_replay(spark, root, chunk_size)[1].table


def moderate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Replay the command log; one row per remaining record with its new state."""
    return moderated_table(spark, root).select("item_type", "id", "spam_score", "moderation_score", "state")


def run_moderate_batch(spark: SparkSession, root: str, out: str, chunk_size: int = DEFAULT_CHUNK) -> dict[str, str]:
    """Replay the log and write the new table, outcomes, changes and quarantine.

    ``out`` must be a new folder; the input is never written. The replay is
    deterministic, so a rerun into another new folder writes the same rows.
    """
    return write_replay(plain_replay(spark, root, chunk_size)[1], out)


def write_replay(rep: Replay, out: str) -> dict[str, str]:
    """Write the table, outcomes, changes and invalid commands of a replay to the new folder ``out``."""
    outcomes = rep.outcomes.persist()
    table = rep.table.drop("t_mod", "t_spam")
    paths = {
        "records": write_dataset(table, f"{out}/records", ["item_type"]),
        "command_outcomes": write_dataset(outcomes, f"{out}/command_outcomes"),
        "state_changes": write_dataset(rep.changes(), f"{out}/state_changes"),
        "quarantine": write_dataset(outcomes.where(F.col("outcome") == "invalid_command"), f"{out}/quarantine"),
    }
    outcomes.unpersist()
    return paths


_OUTCOME_COLUMNS = ["seq", "item_type", "id", "command", "expected_state", "outcome", "state_before", "state_after"]


def command_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct plain-record command."""
    return plain_replay(spark, root)[1].outcomes.select(*_OUTCOME_COLUMNS)


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Feed of plain state changes caused by the log."""
    return plain_replay(spark, root)[1].changes()


def stale_commands(spark: SparkSession, root: str) -> DataFrame:
    """Commands that missed because their record had moved to another queue."""
    o = plain_replay(spark, root)[1].outcomes
    return o.where((F.col("outcome") == "not_found") & F.col("state_before").isNotNull()).select(
        "seq", "item_type", "id", "command", "expected_state", F.col("state_before").alias("actual_state"), "moderator_id"
    )


def author_notices(changes: DataFrame, recs: DataFrame) -> DataFrame:
    """Attach each change's author; anonymous records get no notice."""
    authors = recs.select(*KEY, "author_id").where(F.col("author_id").isNotNull())
    return changes.join(authors, KEY).select("seq", "author_id", "item_type", "id", "new_state")


def on_state_change(spark: SparkSession, root: str) -> DataFrame:
    """One notice per state change for the record's author."""
    recs, rep = plain_replay(spark, root)
    return author_notices(rep.changes(), recs)


def run_on_state_change(spark: SparkSession, root: str, log: str, action) -> int:
    """Run ``action(df, delivery)`` on every notice not delivered before.

    ``log`` records delivered notices by ``seq``, so a rerun after a stop
    hands each notice to the action once. Returns the number delivered now.
    """
    from moderato.operators.hooks import deliver

    return deliver(on_state_change(spark, root), ["seq"], log, action)


def _mark(spark: SparkSession, root: str, command: str) -> DataFrame:
    recs = _policy_records(spark, root)
    targets = read_table(spark, root, "decisions").where(F.col("command") == command).select(*KEY)
    marked = marks.mark(recs, targets, command)
    return marked.select("item_type", "id", "spam_score", "moderation_score", "state", "hit")


def mark_approved(spark: SparkSession, root: str) -> DataFrame:
    """Approve every record an approve command names, ignoring guards and order."""
    return _mark(spark, root, "approve")


def mark_unapproved(spark: SparkSession, root: str) -> DataFrame:
    """Unapprove every record an unapprove command names; spam stays spam."""
    return _mark(spark, root, "unapprove")


def mark_spam(spark: SparkSession, root: str) -> DataFrame:
    """Mark as spam every record an isspam command names."""
    return _mark(spark, root, "isspam")


def mark_ham(spark: SparkSession, root: str) -> DataFrame:
    """Mark as not spam every record an isham command names."""
    return _mark(spark, root, "isham")


def delete_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Remove every record a delete command names."""
    targets = read_table(spark, root, "decisions").where(F.col("command") == "delete").select(*KEY)
    return marks.delete(records(spark, root), targets).select(
        "item_type", "id", "created", "spam_score", "moderation_score"
    )


# Records of one author are spread over this many tasks when the author's verdict is joined back to them.
AUTHOR_SPREAD = 32


def _spam_authors_marked(spark: SparkSession, root: str) -> DataFrame:
    """Every record after the records of blocked authors are marked as spam, with its ``old_state`` and ``hit``."""
    recs = _policy_records(spark, root).withColumns(
        {"old_state": F.col("state"), "_part": F.pmod(F.xxhash64(*KEY), F.lit(AUTHOR_SPREAD))}
    )
    shares = recs.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("state") == st.SPAM, True)).alias("spam")
    )
    blocked = shares.where(2 * F.col("spam") > F.col("n"))
    parts = F.sequence(F.lit(0).cast("long"), F.lit(AUTHOR_SPREAD - 1).cast("long"))
    targets = blocked.select("author_id", F.explode(parts).alias("_part"))
    return marks.mark(recs, targets, "isspam", ["author_id", "_part"]).drop("_part")


_RECORD = [
    "item_type", "id", "created", "last_edited", "spam_score", "moderation_score", "author_id",
    "parent_id", "title", "body", "rating", "tags", "origin",
]


def block_spam_authors(spark: SparkSession, root: str) -> DataFrame:
    """The whole table with every record of mostly-spam authors marked as spam.

    An author is blocked when more than half of their records are spam.
    """
    return _spam_authors_marked(spark, root).select(*_RECORD, "state", "hit")


def run_block_spam_authors(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Save the marked records by key into a new copy of the table, and a state change for each that moved."""
    marked = _spam_authors_marked(spark, root).where("hit").persist()
    saved = upsert(records(spark, root).select(*_RECORD), marked.select(*_RECORD), KEY)
    changes = marked.where(F.col("old_state") != F.col("state")).select(
        *KEY, "author_id", "old_state", F.col("state").alias("new_state")
    )
    paths = {
        "records": write_dataset(saved, f"{out}/records", ["item_type"]),
        "state_changes": write_dataset(changes, f"{out}/state_changes"),
    }
    marked.unpersist()
    return paths


def spam_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Records moderators took out of spam, with how often and how often back in."""
    ch = plain_replay(spark, root)[1].changes()
    per = ch.groupBy(*KEY).agg(
        F.sum((F.col("old_state") == st.SPAM).cast("long")).alias("reversals"),
        F.sum((F.col("new_state") == st.SPAM).cast("long")).alias("into_spam"),
        F.max(F.when(F.col("old_state") == st.SPAM, F.col("seq"))).alias("last_seq"),
    )
    return per.where(F.col("reversals") > 0).select("item_type", "id", "reversals", "into_spam", "last_seq")


def _outcome_counts():
    o = F.col("outcome")
    changed = (
        (o == "applied")
        & F.col("state_before").isin(*st.STATES)
        & F.col("state_after").isin(*st.STATES)
        & (F.col("state_before") != F.col("state_after"))
    )
    return [
        F.count(F.lit(1)).alias("commands"),
        F.sum((o == "applied").cast("long")).alias("applied"),
        F.sum((o == "not_found").cast("long")).alias("not_found"),
        F.sum((o == "invalid_command").cast("long")).alias("invalid"),
        F.sum(changed.cast("long")).alias("changes"),
    ]


def moderator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per moderator (NULL for automated commands): commands by outcome and changes."""
    o = plain_replay(spark, root)[1].outcomes
    return o.groupBy("moderator_id").agg(*_outcome_counts())


def daily_command_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of issue: plain-record commands by outcome and changes."""
    o = plain_replay(spark, root)[1].outcomes
    return o.groupBy(st.utc_day("issued_at").alias("day")).agg(*_outcome_counts())


def spam_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Spam scores learned from moderators' isspam and isham decisions.

    One row per plain record: its label (NULL when no moderator judged it),
    the model's spam probability and the predicted spam score.
    """
    from moderato.operators import scoring

    recs = _policy_records(spark, root)
    cmds = distinct_commands(read_table(spark, root, "decisions"))
    model = scoring.fit(recs, cmds)
    scored = scoring.score(model, recs).join(scoring.labels(cmds), KEY, "left")
    return scored.select("item_type", "id", "label", "spam_probability", "predicted_spam_score")
