"""Jobs over the whole site, plain and versioned records together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.functions import transitions as tr
from moderato.operators import classify as cl
from moderato.operators import edits as ed
from moderato.operators import versions as vs
from moderato.operators.replay import replay_commands
from moderato.operators.versioned_replay import replay_versioned
from moderato.sources.tables import KEY, VERSION_KEY, VERSIONED_TYPES, history, read_table, records
from moderato.sources.writers import checkpoint, write_dataset

_PUBLIC = ["item_type", "id", "version", "created", "author_id", "spam_score", "moderation_score", "title", "body"]
_SCORES = ["spam_score", "moderation_score", "state"]


def _moderated_records(recs: DataFrame, commands: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Plain records after ``commands``, every column kept."""
    plain = commands.where(~F.col("item_type").isin(*VERSIONED_TYPES))
    return replay_commands(cl.classify(recs, thresholds), plain).table


def _moderated_history(versions: DataFrame, commands: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The versions left after ``commands``, every column kept, with their new scores and state."""
    on_versions = commands.where(F.col("item_type").isin(*VERSIONED_TYPES))
    scores = replay_versioned(vs.classify_versions(versions, thresholds), on_versions).scores
    moderated = versions.drop("spam_score", "moderation_score").join(scores, VERSION_KEY)
    return vs.classify_versions(moderated, thresholds)


def _rebuilt(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The plain table and the history after the edit log and then the command log."""
    commands, thresholds = read_table(spark, root, "decisions"), read_table(spark, root, "thresholds")
    # the replay reads the edited history several times
    edited = checkpoint(ed.apply_edits(history(spark, root), read_table(spark, root, "revision_edits")))
    edited = edited.select(*history(spark, root).columns)
    return _moderated_records(records(spark, root), commands, thresholds), _moderated_history(edited, commands, thresholds)


def _public(plain: DataFrame, versions: DataFrame) -> DataFrame:
    shown = plain.where(F.col("state") == st.APPROVED).withColumn("version", F.lit(None).cast("long"))
    return shown.select(*_PUBLIC).unionByName(vs.live_rows(vs.snapshots(versions)).select(*_PUBLIC))


def rebuild_public_site(spark: SparkSession, root: str) -> DataFrame:
    """Everything the public site shows once all edits and then all commands have been worked off."""
    return _public(*_rebuilt(spark, root))


def run_rebuild_public_site(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the new plain table, history, Live, Stage and public content, and set aside invalid log rows.

    All of it follows from the inputs, so a rerun into another new folder writes the same rows.
    """
    plain, versions = _rebuilt(spark, root)
    plain, versions = checkpoint(plain), checkpoint(versions)
    snap = vs.snapshots(versions)
    commands, edits = read_table(spark, root, "decisions").distinct(), read_table(spark, root, "revision_edits")
    invalid = commands.where(tr.command_code().isNull() | tr.expected_code().isNull())
    policy = ["t_mod", "t_spam"]
    return {
        "records": write_dataset(plain.drop(*policy), f"{out}/records", ["item_type"]),
        "history": write_dataset(versions.drop(*policy), f"{out}/history", ["item_type"]),
        "live": write_dataset(vs.live_rows(snap).drop(*policy), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).drop(*policy), f"{out}/stage", ["item_type"]),
        "public": write_dataset(_public(plain, versions), f"{out}/public", ["item_type"]),
        "invalid_commands": write_dataset(invalid, f"{out}/invalid_commands"),
        "invalid_edits": write_dataset(ed.invalid_edits(edits), f"{out}/invalid_edits"),
    }


def _without(commands: DataFrame, moderator_id: int) -> DataFrame:
    return commands.where(~F.col("moderator_id").eqNullSafe(F.lit(moderator_id)))


def _differences(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows that only one table has or whose scores or state differ."""
    before = old.select(*key, F.struct(*_SCORES).alias("old"))
    after = new.select(*key, F.struct(*_SCORES).alias("new"))
    differ = before.join(after, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    gone = F.lit("deleted")
    return differ.select(
        *key,
        F.coalesce("old.state", gone).alias("old_state"),
        F.coalesce("new.state", gone).alias("new_state"),
        "new.spam_score",
        "new.moderation_score",
    )


def undo_moderator(spark: SparkSession, root: str, moderator_id: int = 101) -> DataFrame:
    """Every record and version that ends up different when one moderator's commands are left out.

    Commands of others that missed before may apply now, and the reverse, so
    the log is replayed with and without the account. Only the records that it
    touched can differ, and only those are replayed.
    """
    commands, thresholds = read_table(spark, root, "decisions"), read_table(spark, root, "thresholds")
    touched = commands.where(F.col("moderator_id") == moderator_id).select(*KEY).distinct()
    commands = commands.join(touched, KEY, "left_semi")
    recs = records(spark, root).select(*KEY, "spam_score", "moderation_score").join(touched, KEY, "left_semi")
    versions = (
        history(spark, root).select(*VERSION_KEY, "spam_score", "moderation_score").join(touched, KEY, "left_semi")
    )
    kept = _without(commands, moderator_id)
    plain = _differences(
        _moderated_records(recs, commands, thresholds), _moderated_records(recs, kept, thresholds), KEY
    ).withColumn("version", F.lit(None).cast("long"))
    versioned = _differences(
        _moderated_history(versions, commands, thresholds), _moderated_history(versions, kept, thresholds), VERSION_KEY
    )
    columns = ["item_type", "id", "version", "old_state", "new_state", "spam_score", "moderation_score"]
    return plain.select(*columns).unionByName(versioned.select(*columns))


def run_undo_moderator(spark: SparkSession, root: str, out: str, moderator_id: int = 101) -> dict[str, str]:
    """Write the plain table, history, Live and Stage as they are without one moderator's commands."""
    commands = _without(read_table(spark, root, "decisions"), moderator_id)
    thresholds, policy = read_table(spark, root, "thresholds"), ["t_mod", "t_spam"]
    plain = _moderated_records(records(spark, root), commands, thresholds)
    versions = checkpoint(_moderated_history(history(spark, root), commands, thresholds))
    snap = vs.snapshots(versions)
    return {
        "records": write_dataset(plain.drop(*policy), f"{out}/records", ["item_type"]),
        "history": write_dataset(versions.drop(*policy), f"{out}/history", ["item_type"]),
        "live": write_dataset(vs.live_rows(snap).drop(*policy), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).drop(*policy), f"{out}/stage", ["item_type"]),
        "differences": write_dataset(undo_moderator(spark, root, moderator_id), f"{out}/differences"),
    }


def policy_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Public content that would appear, vanish or change version under the default thresholds.

    Both policies are applied in one pass over each table.
    """
    thresholds = read_table(spark, root, "thresholds")

    def both(df: DataFrame) -> DataFrame:
        now = cl.classify(df, thresholds).withColumn("now", F.col("state") == st.APPROVED)
        return cl.classify(now, None).withColumn("then", F.col("state") == st.APPROVED)

    scores = ["spam_score", "moderation_score"]
    plain = both(records(spark, root).select(*KEY, *scores)).select(
        *KEY, "now", "then", *(F.lit(None).cast("long").alias(c) for c in ("old_version", "new_version"))
    )
    newest = both(history(spark, root).select(*VERSION_KEY, *scores)).groupBy(*KEY).agg(
        F.max(F.when(F.col("now"), F.col("version"))).alias("old_version"),
        F.max(F.when(F.col("then"), F.col("version"))).alias("new_version"),
    )
    live = newest.select(
        *KEY, F.col("old_version").isNotNull().alias("now"), F.col("new_version").isNotNull().alias("then"),
        "old_version", "new_version",
    )
    change = F.when(~F.col("now"), "added").when(~F.col("then"), "removed").otherwise("replaced")
    moved = (F.col("now") != F.col("then")) | ~F.col("old_version").eqNullSafe(F.col("new_version"))
    return plain.unionByName(live).where(moved).select(*KEY, change.alias("change"), "old_version", "new_version")
