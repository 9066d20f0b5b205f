"""Version history kept current by a stream of edits, written incrementally.

Layout under ``out`` (``k`` is a step number: 0 for the starting history,
``batch_id + 1`` for a micro-batch):

* ``snapshot/history``, ``snapshot/published``, ``snapshot/marks`` at step
  ``k``: the whole history, its Live and Stage rows and the last applied
  ``seq`` per record, as of step ``k``. Step 0 holds the starting history;
  a new snapshot is written every ``compact_every`` steps.
* ``layer/history``, ``layer/published``, ``layer/touched`` at step ``k``:
  only the records edited in that micro-batch (their whole new history,
  their Live and Stage rows, and their last applied ``seq``). A record whose
  versions were all deleted appears in ``touched`` with no history rows.
* ``edits`` at step ``k``: the edits that arrived then, each ``seq`` once.
* ``quarantine`` at step ``k``: edits with an unknown op.

Titles and bodies are stored once, in the starting history and in ``edits``.
Later histories name the edit that holds them (``text_seq``; null: the starting
history), so texts never travel while versions are replayed; ``current`` puts
them back.

The current state of a record is its newest layer after the newest
snapshot, else its snapshot rows. A micro-batch therefore reads and writes
work in proportion to the records it edits plus the layers since the last
snapshot, not the whole history. Every folder is written once per step
(``write_batch_once``), so a retried micro-batch recomputes the same rows
from the same inputs and never numbers a version twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators import edits as ed
from moderato.operators import versions as vs
from moderato.sources.tables import KEY, VERSION_KEY
from moderato.streaming import batches

HISTORY = ed.HISTORY_COLUMNS
TEXTS = ["title", "body"]
STATE = [*(c for c in HISTORY if c not in TEXTS), "text_seq"]
PUBLISHED = ["item_type", "id", "version", "spam_score", "moderation_score"]
COMPACT_EVERY = 8

_MARKS_SCHEMA = "item_type string, id bigint, last_seq bigint"


def _snapshot(spark: SparkSession, out: str, before: int | None = None) -> tuple[int, dict[str, DataFrame]]:
    names = ["history", "published", "marks"]
    found = {name: dict(batches.committed_batches(spark, f"{out}/snapshot/{name}")) for name in names}
    # A snapshot counts once all three of its parts are committed.
    steps = set.intersection(*[set(f) for f in found.values()])
    step = max(k for k in steps if before is None or k < before)
    snap = {name: spark.read.parquet(found[name][step]) for name in names}
    return step, snap | {"history": snap["history"].select(*STATE)}


def _layers(spark: SparkSession, out: str, name: str, after: int, before: int | None) -> DataFrame | None:
    frames = [
        spark.read.parquet(f).withColumn("_step", F.lit(k))
        for k, f in batches.committed_batches(spark, f"{out}/layer/{name}")
        if k > after and (before is None or k < before)
    ]
    if not frames:
        return None
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def _resolve(base: DataFrame, layers: DataFrame | None, touched: DataFrame | None) -> DataFrame:
    """Rows of ``base``, replaced per record by the record's newest layer."""
    if touched is None:
        return base
    newest = touched.groupBy(*KEY).agg(F.max("_step").alias("_step"))
    kept = base.join(newest.select(*KEY), KEY, "left_anti")
    if layers is None:
        return kept
    fresh = layers.join(newest, [*KEY, "_step"], "left_semi").drop("_step")
    return kept.unionByName(fresh)


def _first(spark: SparkSession, out: str) -> DataFrame:
    """The starting history."""
    return spark.read.parquet(dict(batches.committed_batches(spark, f"{out}/snapshot/history"))[0])


def _with_texts(spark: SparkSession, out: str, state: DataFrame) -> DataFrame:
    """Whole versions: ``state`` with the titles and bodies that it names."""
    old = state.where(F.col("text_seq").isNull()).join(_first(spark, out).select(*VERSION_KEY, *TEXTS), VERSION_KEY)
    logged = [f for _, f in batches.committed_batches(spark, f"{out}/edits")]
    if not logged:
        return old.select(*HISTORY)
    edited = spark.read.parquet(*logged).select(F.col("seq").alias("text_seq"), *TEXTS)
    return old.select(*HISTORY).unionByName(state.join(edited, "text_seq").select(*HISTORY))


def current(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    """Current ``history``, ``published`` or ``marks`` as of the steps before ``before``."""
    rows = _current(spark, out, name, before)
    return _with_texts(spark, out, rows) if name == "history" else rows


def _current(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    """The same, with the history as it is stored."""
    step, snap = _snapshot(spark, out, before)
    touched = _layers(spark, out, "touched", step, before)
    if name == "marks":
        if touched is None:
            return snap["marks"]
        newest = touched.groupBy(*KEY).agg(F.max("last_seq").alias("last_seq"))
        return snap["marks"].join(newest.select(*KEY), KEY, "left_anti").unionByName(newest)
    return _resolve(snap[name], _layers(spark, out, name, step, before), touched)


def _published(hist: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Live and Stage rows of a history, picked by number and scores alone."""
    return vs.published(vs.snapshots(vs.classify_versions(hist.select(*PUBLISHED), thresholds)), PUBLISHED)


def start(spark: SparkSession, out: str, initial_history: DataFrame, thresholds: DataFrame) -> None:
    """Write step 0 from the starting history unless it is already there."""
    hist = initial_history.select(*HISTORY, F.lit(None).cast("long").alias("text_seq"))
    batches.write_batch_once(hist, f"{out}/snapshot/history", 0)
    batches.write_batch_once(_published(hist, thresholds), f"{out}/snapshot/published", 0)
    batches.write_batch_once(spark.createDataFrame([], _MARKS_SCHEMA), f"{out}/snapshot/marks", 0)


def _without_texts(edits: DataFrame) -> DataFrame:
    return edits.drop(*TEXTS).withColumn("text_seq", F.col("seq"))


def apply_batch(spark: SparkSession, out: str, edits: DataFrame, batch_id: int, thresholds: DataFrame,
                compact_every: int = COMPACT_EVERY) -> None:
    """Apply one micro-batch of edits and write its layer (and maybe a snapshot)."""
    step = batch_id + 1
    new_edits, log = batches.new_rows(spark, edits.dropDuplicates(["seq"]), f"{out}/edits", step)
    fresh = _without_texts(new_edits)
    hist = _current(spark, out, "history", before=step)
    # A record whose edits arrive out of order is built anew from its first history and all its edits.
    marks = _current(spark, out, "marks", before=step)
    late = new_edits.join(marks, KEY).where(F.col("seq") < F.col("last_seq")).select(*KEY).distinct().persist()
    if log and not late.isEmpty():
        fresh = fresh.unionByName(_without_texts(log).join(late, KEY, "left_semi"))
        first = _first(spark, out).select(*STATE).join(late, KEY, "left_semi")
        hist = hist.join(late, KEY, "left_anti").unionByName(first)
    fresh = fresh.persist()
    hist = hist.join(fresh.select(*KEY).distinct(), KEY, "left_semi")
    new = ed.apply_edits(hist, fresh, columns=STATE).select(*STATE)
    folder = batches.write_batch_once(new, f"{out}/layer/history", step)
    batches.write_batch_once(_published(spark.read.parquet(folder), thresholds), f"{out}/layer/published", step)
    touched = fresh.groupBy(*KEY).agg(F.max("seq").alias("last_seq"))
    batches.write_batch_once(touched, f"{out}/layer/touched", step)
    batches.write_batch_once(ed.invalid_edits(new_edits), f"{out}/quarantine", step)
    fresh.unpersist()
    late.unpersist()
    if step % compact_every == 0:
        for name in ["history", "published", "marks"]:
            batches.write_batch_once(_current(spark, out, name, before=step + 1), f"{out}/snapshot/{name}", step)
