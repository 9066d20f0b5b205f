"""Structured Streaming jobs.

Every job reads its source folder as a file stream with the declared schema,
keeps its progress (and state) in a checkpoint folder and can be stopped and
started again from that checkpoint without losing or repeating output.

* ``classify_submissions``: classify records as they arrive and route each to
  a folder per state; copies are dropped across batches by streaming
  de-duplication on the record key.
* ``queue_counts``: live counts of every review queue.
* ``state_changes`` / ``command_outcomes``: replay the command stream with
  the batch replay operator, one micro-batch at a time. Each record's state
  index and last applied ``seq`` are kept without expiry in a keyed state
  table (``moderato.streaming.keyed``); starting scores come from the
  static record table. A command delivered again is known by its own
  ``seq`` and ignored. A command that arrives after a later one of its record
  has been applied makes that record's whole log run again. Changes that no
  longer hold are then withdrawn or replaced in the change feed.
  ``latest_outcomes`` and ``latest_changes`` read the newest of each ``seq``.
* ``reconcile_stages``: keep the full version history, Live and Stage
  current as edits arrive, writing per batch only the records it edited
  (see ``moderato.streaming.history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators import classify as cl
from moderato.operators.replay import replay_commands
from moderato.sources.tables import KEY, SCHEMAS, VERSIONED_TYPES, null_nan
from moderato.streaming import batches, history, keyed


def read_stream(spark: SparkSession, source: str, table: str, max_files: int = 1) -> DataFrame:
    """A file stream of one table's Parquet files, with its declared schema."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files).parquet(source)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# -- classification ---------------------------------------------------------

_CLASSIFIED = ["item_type", "id", "created", "spam_score", "moderation_score", "state"]


def classified_stream(stream: DataFrame, thresholds: DataFrame) -> DataFrame:
    records = null_nan(stream.dropDuplicates(KEY), "spam_score", "moderation_score")
    return cl.classify(records, thresholds).select(*_CLASSIFIED)


def classify_submissions(spark: SparkSession, source: str, thresholds: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         max_files: int = 1):
    """Start the classifying stream; rows land in ``out/state=<state>/``."""
    df = classified_stream(read_stream(spark, source, "submissions", max_files), thresholds)
    return (
        _writer(df, checkpoint, available_now)
        .format("parquet")
        .option("path", out)
        .partitionBy("state")
        .outputMode("append")
        .start()
    )


def queue_counts(spark: SparkSession, source: str, thresholds: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 max_files: int = 1):
    """Start the queue-count stream; every batch writes the whole counts table."""
    df = classified_stream(read_stream(spark, source, "submissions", max_files), thresholds)
    counts = df.groupBy("item_type", "state").agg(F.count(F.lit(1)).alias("records"))

    def publish(batch: DataFrame, batch_id: int):
        batches.write_batch_once(batch, out, batch_id)

    return _writer(counts, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest committed batch written under ``base``."""
    folder = batches.latest_batch(spark, base)
    return spark.read.parquet(folder) if folder else None


# -- command replay ---------------------------------------------------------

_STATE_SCHEMA = "item_type string, id bigint, state_index int, last_seq bigint"


def replay_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, records: DataFrame,
                 compact_every: int = keyed.COMPACT_EVERY) -> None:
    """Replay one micro-batch of commands from the state the earlier ones left.

    Writes ``out/outcomes``, ``out/changes`` and ``out/quarantine`` for the
    batch, and the new state of the records it touched to ``out/state``.
    ``out/changes`` is a feed: a later row of a ``seq`` replaces the earlier
    one, and a row marked ``withdrawn`` takes it back.
    """
    step = batch_id + 1
    empty = spark.createDataFrame([], _STATE_SCHEMA)
    state = keyed.current(spark, f"{out}/state", KEY, empty, before=step)
    plain = batch.where(~F.col("item_type").isin(*VERSIONED_TYPES)).dropDuplicates(["seq"])
    new, log = batches.new_rows(spark, plain, f"{out}/commands", step)
    late = new.join(state, KEY).where(F.col("seq") < F.col("last_seq")).select(*KEY).distinct().persist()
    anything_late = log is not None and not late.isEmpty()
    commands, starts = new, state
    if anything_late:
        commands = new.unionByName(log.join(late, KEY, "left_semi"))
        starts = state.join(late, KEY, "left_anti")
    rep = replay_commands(records, commands, start_states=starts.select(*KEY, "state_index"))
    number = F.lit(step).cast("long").alias("step")
    folder = batches.write_batch_once(rep.outcomes.select("*", number), f"{out}/outcomes", step)
    # Everything else of the batch is derived from its written outcomes.
    outcomes = spark.read.parquet(folder).drop("step")
    # Only records with late commands have changes to take back.
    told = latest_changes(spark, out, before=step) if anything_late else None
    feed = corrected(changes_of(outcomes), told, late)
    batches.write_batch_once(feed.select("*", number), f"{out}/changes", step)
    invalid = outcomes.where(F.col("outcome") == "invalid_command").join(new.select("seq"), "seq", "left_semi")
    batches.write_batch_once(invalid, f"{out}/quarantine", step)
    new_state = outcomes.groupBy(*KEY).agg(
        F.max_by("state_index", "seq").alias("state_index"), F.max("seq").alias("last_seq")
    )
    keyed.write_step(new_state, f"{out}/state", KEY, empty, step, compact_every)
    late.unpersist()


def replay_commands_stream(spark: SparkSession, source: str, records: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True, compact_every: int = keyed.COMPACT_EVERY, max_files: int = 1):
    """Start the command-replay stream over the command log files in ``source``, ``max_files`` at a time.

    ``records`` carries the policy columns (``t_mod``, ``t_spam``). Each
    record's state index and last applied ``seq`` persist in ``out/state``
    without expiry; the replay of a batch is the batch replay operator, so
    busy records are split exactly as in batch.
    """
    stream = read_stream(spark, source, "decisions", max_files)
    # The record table is static for the life of the stream and read by every
    # micro-batch, so what the replay needs of it is kept cached rather than
    # re-read and re-deduplicated.
    static = records.select(*KEY, "spam_score", "moderation_score", "t_mod", "t_spam").persist()

    def publish(batch: DataFrame, batch_id: int):
        replay_batch(spark, out, batch, batch_id, static, compact_every)

    return _writer(stream, checkpoint, available_now).foreachBatch(publish).start()


def state_changes(spark: SparkSession, source: str, records: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                  max_files: int = 1):
    """Start the replay stream; state changes accumulate in ``out/changes``."""
    return replay_commands_stream(spark, source, records, out, checkpoint, available_now, max_files=max_files)


def command_outcomes(spark: SparkSession, source: str, records: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     max_files: int = 1):
    """Start the replay stream; outcomes in ``out/outcomes``, invalid ones also in ``out/quarantine``."""
    return replay_commands_stream(spark, source, records, out, checkpoint, available_now, max_files=max_files)


def changes_of(outcomes: DataFrame) -> DataFrame:
    """Applied commands that moved a record to another plain state."""
    return outcomes.where(
        (F.col("outcome") == "applied")
        & (F.col("state_after") != "deleted")
        & (F.col("state_before") != F.col("state_after"))
    ).select("item_type", "id", "seq", F.col("state_before").alias("old_state"), F.col("state_after").alias("new_state"))


def _newest(rows: DataFrame) -> DataFrame:
    """The row of every ``seq`` from the newest step that wrote one."""
    columns = [c for c in rows.columns if c != "step"]
    return rows.groupBy("seq").agg(F.max_by(F.struct(*columns), "step").alias("row")).select("row.*")


def latest_outcomes(spark: SparkSession, out: str) -> DataFrame | None:
    """The outcome of every command received so far."""
    rows = read_all_batches(spark, f"{out}/outcomes")
    return rows and _newest(rows)


def latest_changes(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The change feed with its corrections worked in: one row for every change that stands."""
    rows = read_all_batches(spark, f"{out}/changes", before)
    return rows and _newest(rows).where(~F.col("withdrawn")).drop("withdrawn")


def corrected(changes: DataFrame, told: DataFrame | None, late: DataFrame) -> DataFrame:
    """What to add to a feed that has ``told`` of changes, now that ``changes`` are known.

    Records in ``late`` were replayed from their whole log: changes that came
    out as before are not repeated, and those that did not come out are withdrawn.
    """
    news = changes.withColumn("withdrawn", F.lit(False))
    if told is None:
        return news
    told = told.join(late, KEY, "left_semi").select(*changes.columns)
    gone = told.join(changes.select("seq"), "seq", "left_anti").withColumn("withdrawn", F.lit(True))
    return news.join(told, changes.columns, "left_anti").unionByName(gone)


def read_all_batches(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """Every committed batch under ``base`` (one folder per batch id), or those before step ``before``."""
    found = _first_per_batch(batches.committed_batches(spark, base))
    folders = [f for k, f in found if before is None or k < before]
    return spark.read.parquet(*folders) if folders else None


def _first_per_batch(found):
    seen, out = set(), []
    for bid, folder in found:
        if bid not in seen:
            seen.add(bid)
            out.append((bid, folder))
    return out


# -- history reconciliation ---------------------------------------------------


def reconcile_stages(
    spark: SparkSession,
    source: str,
    initial_history: DataFrame,
    thresholds: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = history.COMPACT_EVERY,
    max_files: int = 1,
):
    """Start the reconciling stream (layout in ``moderato.streaming.history``).

    Each micro-batch applies its edits in ``seq`` order per record to the
    current history of the records it names, and writes their new history,
    Live and Stage rows as a layer; ``history.current(spark, out,
    "published")`` reads the up-to-date Live and Stage tables.
    """
    history.start(spark, out, initial_history, thresholds)
    edits = read_stream(spark, source, "revision_edits", max_files)

    def publish(batch: DataFrame, batch_id: int):
        history.apply_batch(spark, out, batch, batch_id, thresholds, compact_every)

    return _writer(edits, checkpoint, available_now).foreachBatch(publish).start()
