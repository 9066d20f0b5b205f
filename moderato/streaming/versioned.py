"""The state-change feed of versioned records, kept current as commands arrive.

Each micro-batch replays its commands with the batch operator, so busy records
are split as in batch. ``out/versions`` keeps the versions and scores of every
record that a command named, without expiry; other records start from the given
history. A command older than one already worked off makes the whole log of its
record run again, and the feed in ``out/changes`` is corrected.
``jobs.latest_changes`` reads the feed with its corrections worked in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators.versioned_replay import changes_of, replay_versioned
from moderato.operators.versions import classify_versions
from moderato.sources.tables import KEY, VERSION_KEY, VERSIONED_TYPES
from moderato.streaming import batches, jobs, keyed

_VERSION = ["version", "spam_score", "moderation_score"]
_STATE_SCHEMA = (
    "item_type string, id bigint, last_seq bigint, "
    "versions array<struct<version: bigint, spam_score: double, moderation_score: double>>"
)


def replay_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, history: DataFrame, thresholds: DataFrame) -> None:
    """Replay one micro-batch of commands from the versions that earlier ones left."""
    step = batch_id + 1
    empty = spark.createDataFrame([], _STATE_SCHEMA)
    state = keyed.current(spark, f"{out}/versions", KEY, empty, before=step)
    arrived = batch.where(F.col("item_type").isin(*VERSIONED_TYPES)).dropDuplicates(["seq"])
    new, log = batches.new_rows(spark, arrived, f"{out}/commands", step)
    touched = new.select(*KEY).distinct()
    late = new.join(state, KEY).where(F.col("seq") < F.col("last_seq")).select(*KEY).distinct().persist()
    anything_late = log is not None and not late.isEmpty()
    known = state.join(touched, KEY, "left_semi")
    commands = new
    if anything_late:
        known = known.join(late, KEY, "left_anti")
        commands = new.unionByName(log.join(late, KEY, "left_semi"))
    left = known.select(*KEY, F.explode("versions").alias("_v")).select(*KEY, "_v.*")
    stored = history.select(*KEY, *_VERSION).join(touched, KEY, "left_semi").join(known, KEY, "left_anti")
    replay = replay_versioned(classify_versions(stored.unionByName(left), thresholds), commands)

    number = F.lit(step).cast("long").alias("step")
    outcomes = spark.read.parquet(batches.write_batch_once(replay.outcomes, f"{out}/outcomes", step))
    told = jobs.latest_changes(spark, out, before=step) if anything_late else None
    feed = jobs.corrected(changes_of(outcomes), told, late)
    batches.write_batch_once(feed.select("*", number), f"{out}/changes", step)
    versions = replay.scores.groupBy(*KEY).agg(F.collect_list(F.struct(*_VERSION)).alias("versions"))
    # a record without versions keeps its row, or it would start from the history again
    new_state = outcomes.groupBy(*KEY).agg(F.max("seq").alias("last_seq")).join(versions, KEY, "left")
    keyed.write_step(new_state.withColumn("versions", F.coalesce("versions", F.array())), f"{out}/versions", KEY, empty, step)
    late.unpersist()


def state_changes(
    spark: SparkSession, source: str, history: DataFrame, thresholds: DataFrame, out: str, checkpoint: str,
    available_now: bool = True, max_files: int = 1,
):
    """Start the stream over the command log files in ``source``; ``history`` gives each record's first versions."""
    stream = jobs.read_stream(spark, source, "decisions", max_files).writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)

    def publish(batch: DataFrame, batch_id: int):
        replay_batch(spark, out, batch, batch_id, history, thresholds)

    return stream.foreachBatch(publish).start()
