"""Jobs over versioned records: Live, Stage, views, edits and commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import states as st
from moderato.operators import classify as cl
from moderato.operators import edits as ed
from moderato.operators import marks
from moderato.operators import queues as q
from moderato.operators import versions as vs
from moderato.operators.versioned_replay import changes_of, replay_versioned
from moderato.policy import with_policy
from moderato.sources.tables import KEY, VERSION_KEY, VERSIONED_TYPES, history, read_table
from moderato.sources.writers import write_dataset

_ROW = ["item_type", "id", "version", "created", "last_edited", "author_id", "spam_score", "moderation_score", "title", "body"]


def _thresholds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "thresholds")


def _snap(
    spark: SparkSession, root: str, hist: DataFrame | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Stage and Live of every record; with ``columns``, only those beside the version and its scores are read."""
    h = history(spark, root) if hist is None else hist
    if columns is not None:
        h = h.select(*dict.fromkeys([*VERSION_KEY, "spam_score", "moderation_score", *columns]))
    return vs.snapshots(vs.classify_versions(h, _thresholds(spark, root)))


def _published(spark: SparkSession, root: str) -> DataFrame:
    """Live and Stage with all their columns, told apart by ``stage``."""
    return vs.published_rows(history(spark, root), _thresholds(spark, root))


def live_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each record's newest approved version, public while newer edits wait."""
    return _published(spark, root).where(F.col("stage") == vs.LIVE).select(*_ROW)


def stage_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each record's newest version, whatever its state."""
    return _published(spark, root).where(F.col("stage") == vs.STAGE).select(*_ROW)


_PUBLISHED = ["item_type", "id", "version", "spam_score", "moderation_score", "title", "body"]


def publish_versions(spark: SparkSession, root: str) -> DataFrame:
    """Live and Stage rows of every versioned record."""
    return _published(spark, root).select("stage", *_PUBLISHED)


def run_publish_versions(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write Live and Stage, every payload column included, in one pass; each is partitioned by type."""
    published = write_dataset(_published(spark, root), f"{out}/published", ["stage", "item_type"])
    return {"live": f"{published}/stage={vs.LIVE}", "stage": f"{published}/stage={vs.STAGE}"}


def version_flags(spark: SparkSession, root: str) -> DataFrame:
    """Stage and Live version numbers and the has-version flags."""
    return vs.flags(_snap(spark, root, columns=[]))


def latest_version_matching(spark: SparkSession, root: str) -> DataFrame:
    """Each record's newest version not yet scored for spam."""
    columns = [*VERSION_KEY, "last_edited", "moderation_score"]
    versions = history(spark, root).select(*columns, "spam_score")
    return vs.latest_matching(versions, F.col("spam_score").isNull()).select(*columns)


_VIEW_ROW = ["item_type", "id", "version", "created", "spam_score", "moderation_score", "title"]


def versioned_approved_if_latest(spark: SparkSession, root: str) -> DataFrame:
    """Live versions that are also their record's newest version."""
    return vs.view(_snap(spark, root, columns=["title"]), "approved_if_latest").select(
        "item_type", "id", "version", "spam_score", "moderation_score", "title"
    )


def versioned_unapproved(spark: SparkSession, root: str) -> DataFrame:
    """Pending newest versions that are not spam: the versioned review queue."""
    return vs.view(_snap(spark, root, columns=_VIEW_ROW), "unapproved").select(*_VIEW_ROW)


def versioned_spam(spark: SparkSession, root: str) -> DataFrame:
    """Pending newest versions that are spam."""
    return vs.view(_snap(spark, root, columns=_VIEW_ROW), "spam").select(*_VIEW_ROW)


def versioned_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per versioned type and view, zero counts included."""
    snap = _snap(spark, root, columns=[])
    state = F.col("stage.state")
    per_type = snap.groupBy("item_type").agg(
        F.count(F.col("live")).alias("approved"),
        F.count(F.when(state == st.APPROVED, True)).alias("approved_if_latest"),
        F.count(F.when(state == st.UNAPPROVED, True)).alias("unapproved"),
        F.count(F.when(state == st.SPAM, True)).alias("spam"),
        F.count(F.lit(1)).alias("any"),
    )
    views = ["approved", "approved_if_latest", "unapproved", "spam", "any"]
    return per_type.unpivot("item_type", views, "view", "records").select(
        "item_type", "view", F.col("records").cast("long").alias("records")
    )


def versioned_queue_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 0 of each versioned type's review queue, oldest record first."""
    pending = vs.view(_snap(spark, root, columns=["created", "last_edited", "title"]), "unapproved")
    return q.top_positions(pending, ["item_type"], q.QUEUE_ORDER, q.PAGE_SIZE).select(
        "item_type", "position", "id", "version", "created", "title"
    )


def revision_pending_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per record, how many versions sit above the Live one."""
    h = history(spark, root)
    f = vs.flags(_snap(spark, root, h, columns=[])).select(*KEY, "live_version", "stage_version")
    above = h.join(f, KEY).where(F.col("version") > F.coalesce(F.col("live_version"), F.lit(0)))
    depth = above.groupBy(*KEY, "live_version", "stage_version").agg(F.count(F.lit(1)).alias("pending_versions"))
    return depth.select("item_type", "id", "live_version", "stage_version", "pending_versions")


def join_version_parts(spark: SparkSession, root: str) -> DataFrame:
    """Whole versions: base history with the subclass part columns."""
    parts = read_table(spark, root, "revision_extras")
    return vs.with_parts(history(spark, root), parts).select(
        "item_type", "id", "version", "spam_score", "moderation_score", "title", "word_count", "attachment", "categories"
    )


def live_with_parts(spark: SparkSession, root: str) -> DataFrame:
    """Public content of versioned records: Live versions with their part columns."""
    live = vs.live_rows(_snap(spark, root, columns=["title", "body"]))
    parts = read_table(spark, root, "revision_extras")
    return vs.with_parts(live, parts).select(
        "item_type", "id", "version", "title", "body", "word_count", "attachment", "categories"
    )


def approved_content(spark: SparkSession, root: str) -> DataFrame:
    """Everything the public site shows: approved plain records and Live versions."""
    from moderato.plans.states import _view

    cols = ["item_type", "id", "version", "created", "spam_score", "moderation_score", "title", "body"]
    plain = _view(spark, root, "approved").withColumn("version", F.lit(None).cast("long")).select(*cols)
    live = _published(spark, root).where(F.col("stage") == vs.LIVE).select(*cols)
    return plain.unionByName(live)


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revision_edits")


def append_version(spark: SparkSession, root: str) -> DataFrame:
    """New versions from the append edits, numbered after each record's highest."""
    return ed.append_versions(history(spark, root), _edits(spark, root)).select(
        "seq", "item_type", "id", "version", "created", "last_edited", "spam_score", "moderation_score", "title"
    )


def amend_version(spark: SparkSession, root: str) -> DataFrame:
    """Versions overwritten in place by their last amend edit."""
    return ed.amend_versions(history(spark, root), _edits(spark, root)).select(
        "item_type", "id", "version", "spam_score", "moderation_score", "title", "last_edited", "amended"
    )


def delete_version(spark: SparkSession, root: str) -> DataFrame:
    """The history without deleted versions, with its new Live and Stage marks."""
    remaining = ed.delete_versions(history(spark, root), _edits(spark, root))
    f = vs.flags(_snap(spark, root, remaining, columns=[])).select(*KEY, "live_version", "stage_version")
    out = remaining.join(f, KEY)
    return out.select(
        *VERSION_KEY,
        "spam_score",
        "moderation_score",
        F.coalesce(F.col("version") == F.col("live_version"), F.lit(False)).alias("is_live"),
        (F.col("version") == F.col("stage_version")).alias("is_stage"),
    )


def delete_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history without the records named by delete_all edits."""
    return ed.delete_records(history(spark, root), _edits(spark, root)).select(*VERSION_KEY, "last_edited")


def _new_history(spark: SparkSession, root: str) -> DataFrame:
    return ed.apply_edits(history(spark, root), _edits(spark, root))


def apply_revision_edits(spark: SparkSession, root: str) -> DataFrame:
    """The history after the whole edit log, applied in order per record."""
    return _new_history(spark, root).select(*_ROW)


def run_apply_revision_edits(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the new history, parts, Live, Stage and quarantined edits to ``out``.

    Everything is derived from the inputs alone, so a rerun into a new folder
    after a stopped run writes the same rows; the input history is never
    written.
    """
    new = _new_history(spark, root).persist()
    parts = ed.surviving_parts(read_table(spark, root, "revision_extras"), history(spark, root), new)
    snap = _snap(spark, root, new.select(*_ROW))
    paths = {
        "history": write_dataset(new.select(*_ROW), f"{out}/history", ["item_type"]),
        "parts": write_dataset(parts, f"{out}/parts", ["item_type"]),
        "live": write_dataset(vs.live_rows(snap).select(*_ROW), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).select(*_ROW), f"{out}/stage", ["item_type"]),
        "quarantine": write_dataset(ed.invalid_edits(_edits(spark, root)), f"{out}/quarantine"),
    }
    new.unpersist()
    return paths


_RECONCILED = ["stage", "item_type", "id", "version", "spam_score", "moderation_score"]


def reconcile(stored: DataFrame, new_history: DataFrame, touched: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stored Live and Stage brought up to date for the ``touched`` records only.

    Rows of untouched records are carried over from ``stored`` unchanged;
    touched records are published again from their new history.
    """
    kept = stored.join(touched, KEY, "left_anti")
    fresh = vs.snapshots(vs.classify_versions(new_history.join(touched, KEY, "left_semi"), thresholds))
    return kept.select(*_RECONCILED).unionByName(vs.published(fresh, _RECONCILED[1:]))


def reconcile_stages(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Live and Stage after the edit log, rebuilding only touched records.

    ``stored`` is what an earlier run published; its rows of untouched records
    stay as they are, and only the history of touched ones is worked on.
    Without it, the stages before the edits are derived from the history.
    """
    if stored is None:
        stored = vs.published(_snap(spark, root, columns=[]), _RECONCILED[1:])
    edits = _edits(spark, root)
    touched = ed.valid_edits(edits).select(*KEY).distinct()
    edited = ed.apply_edits(history(spark, root).join(touched, KEY, "left_semi"), edits)
    return reconcile(stored, edited.select(*_ROW), touched, _thresholds(spark, root))


def live_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records whose public Live version changed after the edit log."""
    cols = ["version", "spam_score", "moderation_score", "title", "body"]
    before = vs.live_rows(_snap(spark, root)).select(*KEY, *[F.col(c).alias(f"b_{c}") for c in cols])
    after = vs.live_rows(_snap(spark, root, _new_history(spark, root).select(*_ROW))).select(
        *KEY, *[F.col(c).alias(f"a_{c}") for c in cols]
    )
    j = before.join(after, KEY, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    change = (
        F.when(F.col("b_version").isNull(), F.lit("added"))
        .when(F.col("a_version").isNull(), F.lit("removed"))
        .otherwise(F.lit("replaced"))
    )
    return j.where(~same).select(
        *KEY, F.col("b_version").alias("old_version"), F.col("a_version").alias("new_version"), change.alias("change")
    )


def mark_version(spark: SparkSession, root: str) -> DataFrame:
    """Approve the Stage version of every versioned record an approve command names."""
    h = vs.classify_versions(history(spark, root), _thresholds(spark, root))
    cmds = read_table(spark, root, "decisions")
    targets = cmds.where((F.col("command") == "approve") & F.col("item_type").isin(*VERSIONED_TYPES)).select(*KEY)
    stage = h.groupBy(*KEY).agg(F.max("version").alias("version"))
    target_versions = stage.join(targets.dropDuplicates(), KEY, "left_semi")
    marked = marks.mark(h, target_versions, "approve", VERSION_KEY)
    return marked.select(*VERSION_KEY, "spam_score", "moderation_score", "state", "hit")


def _versioned_replay(spark: SparkSession, root: str):
    h = vs.classify_versions(history(spark, root), _thresholds(spark, root))
    cmds = read_table(spark, root, "decisions").where(F.col("item_type").isin(*VERSIONED_TYPES))
    return h, replay_versioned(h, cmds)


def moderate_versions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every surviving version after replaying commands on versioned records."""
    rep = _versioned_replay(spark, root)[1]
    out = with_policy(rep.scores, _thresholds(spark, root))
    return out.select(*VERSION_KEY, "spam_score", "moderation_score", st.plain_state().alias("state"))


def versioned_command_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and target version of every command on a versioned record."""
    return _versioned_replay(spark, root)[1].outcomes.select(
        "seq", "item_type", "id", "command", "expected_state", "outcome", "target_version", "state_before", "state_after"
    )


def versioned_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """State-change feed of commands on versioned records."""
    return changes_of(_versioned_replay(spark, root)[1].outcomes)


def versioned_author_notices(spark: SparkSession, root: str) -> DataFrame:
    """One notice per state change for the author of the version that changed."""
    authors = history(spark, root).select(*VERSION_KEY, "author_id").where(F.col("author_id").isNotNull())
    return versioned_state_changes(spark, root).join(authors, VERSION_KEY).select(
        "seq", "author_id", *VERSION_KEY, "new_state"
    )


def run_versioned_author_notices(spark: SparkSession, root: str, log: str, action) -> int:
    """Run ``action(df, delivery)`` on every notice not delivered before; ``log`` remembers them by ``seq``."""
    from moderato.operators.hooks import deliver

    return deliver(versioned_author_notices(spark, root), ["seq"], log, action)


def versioned_export_review_queues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every versioned review queue in full, in review order with pages.

    With ``out``, the queues are written there as a new dataset by type and state.
    """
    snap = _snap(spark, root, columns=["created", "author_id", "title", "body"])
    waiting = vs.stage_rows(snap).where(F.col("state") != st.APPROVED)
    rows = q.full_queues(waiting).select(
        "item_type", "state", "position", "page", "id", "version", "created", "author_id", "title", "body"
    )
    if out is not None:
        write_dataset(rows, out, ["item_type", "state"])
    return rows


# The phrase that the search over versioned queues looks for.
SEARCH_PHRASE = "rendrugüi"


def search_versioned_queues(spark: SparkSession, root: str, phrase: str = SEARCH_PHRASE) -> DataFrame:
    """Matches of ``phrase`` in title or body in every versioned queue, with their pages and counts.

    A record can match in the approved queue and, with a newer version, in another.
    """
    snap = _snap(spark, root, columns=["created", "title", "body"])
    queued = vs.live_rows(snap).unionByName(vs.stage_rows(snap).where(F.col("state") != st.APPROVED))
    hits = queued.where(cl.contains_ignore_case("title", phrase) | cl.contains_ignore_case("body", phrase))
    ranked = q.full_queues(hits.select("item_type", "state", "id", "version", "created", "title"))
    totals = ranked.groupBy("item_type", "state").agg(F.count(F.lit(1)).alias("total_rows"))
    return ranked.join(totals, ["item_type", "state"]).select(
        "item_type", "state", "position", "page", "total_rows",
        F.ceil(F.col("total_rows") / q.PAGE_SIZE).cast("long").alias("total_pages"),
        "id", "version", "created", "title",
    )


def _write_history_outputs(spark: SparkSession, root: str, out: str, new_history: DataFrame, parts: DataFrame) -> dict[str, str]:
    snap = _snap(spark, root, new_history)
    return {
        "history": write_dataset(new_history, f"{out}/history", ["item_type"]),
        "parts": write_dataset(parts, f"{out}/parts", ["item_type"]),
        "live": write_dataset(vs.live_rows(snap).select(*_ROW), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).select(*_ROW), f"{out}/stage", ["item_type"]),
    }


def run_delete_version(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the history, part rows, Live and Stage without the deleted versions."""
    edits = _edits(spark, root)
    remaining = ed.delete_versions(history(spark, root), edits).select(*_ROW)
    parts = ed.delete_versions(read_table(spark, root, "revision_extras"), edits)
    return _write_history_outputs(spark, root, out, remaining, parts)


def run_delete_all_versions(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the history, part rows, Live and Stage without the deleted records."""
    edits = _edits(spark, root)
    remaining = ed.delete_records(history(spark, root), edits).select(*_ROW)
    parts = ed.delete_records(read_table(spark, root, "revision_extras"), edits)
    return _write_history_outputs(spark, root, out, remaining, parts)


def run_reconcile_stages(spark: SparkSession, root: str, out: str, stored: str | None = None) -> dict[str, str]:
    """Write the reconciled Live and Stage rows as a new dataset, by stage and type.

    ``stored`` is the folder that an earlier run of this job published.
    """
    before = None if stored is None else spark.read.parquet(stored)
    rows = reconcile_stages(spark, root, before)
    return {"published": write_dataset(rows, f"{out}/published", ["stage", "item_type"])}


def run_moderate_versions_batch(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Replay versioned commands; write history, Live, Stage, outcomes and changes.

    The new history keeps every payload column of the surviving versions.
    """
    replay = _versioned_replay(spark, root)[1]
    outcomes = spark.read.parquet(write_dataset(replay.outcomes, f"{out}/command_outcomes"))
    scores = replay.scores.select(*VERSION_KEY, F.col("spam_score").alias("_s"), F.col("moderation_score").alias("_m"))
    new = history(spark, root).join(scores, VERSION_KEY).withColumns(
        {"spam_score": F.col("_s"), "moderation_score": F.col("_m")}
    ).select(*_ROW)
    moderated = spark.read.parquet(write_dataset(new, f"{out}/history", ["item_type"]))
    snap = _snap(spark, root, moderated)
    return {
        "history": f"{out}/history",
        "live": write_dataset(vs.live_rows(snap).select(*_ROW), f"{out}/live", ["item_type"]),
        "stage": write_dataset(vs.stage_rows(snap).select(*_ROW), f"{out}/stage", ["item_type"]),
        "command_outcomes": f"{out}/command_outcomes",
        "state_changes": write_dataset(changes_of(outcomes), f"{out}/state_changes"),
    }
