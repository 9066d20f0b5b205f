"""Streams equal their batch jobs, across a restart and redelivered rows."""

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from moderato.operators import classify as cl
from moderato.plans import decisions, versions
from moderato.sources.tables import history, read_table, records
from moderato.streaming import history as history_state
from moderato.streaming import jobs, versioned


def _pieces(df, order, parts=3):
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).persist()
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _arriving(pieces, order):
    """The pieces in another order; ``mixed`` also puts rows of all of them, some twice, into each."""
    if order == "mixed":
        rows = pieces[0].unionAll(pieces[1]).unionAll(pieces[2])
        place = F.pmod(F.xxhash64("seq"), F.lit(3))
        return [rows.where(place == i).unionAll(rows.where((place == i) & (F.col("seq") % 5 == 0))) for i in range(3)]
    return pieces[::-1] if order == "reversed" else pieces


def _run(pieces, source, start):
    pieces[0].coalesce(1).write.mode("append").parquet(source)
    start().awaitTermination()
    for p in pieces[1:]:
        p.coalesce(1).write.mode("append").parquet(source)
    # The first file again: every row in it is a redelivery.
    pieces[0].coalesce(1).write.mode("append").parquet(source)
    start().awaitTermination()


def _same(a, b):
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.select(*a.columns).collect())


@pytest.mark.parametrize("order", ["log", "reversed", "mixed"])
def test_state_change_stream_equals_batch(spark, odd, scratch, order):
    src, out, ck = (os.path.join(scratch, d) for d in ["src", "out", "ck"])
    recs = cl.classify(records(spark, odd), read_table(spark, odd, "thresholds"))
    pieces = _arriving(_pieces(read_table(spark, odd, "decisions"), ["seq"]), order)
    _run(pieces, src, lambda: jobs.state_changes(spark, src, recs, out, ck))
    _same(jobs.latest_changes(spark, out), decisions.state_changes(spark, odd))
    feed = sorted(spark.read.parquet(os.path.join(out, "changes")).collect(), key=lambda r: r.step)
    stands = {r.seq: r for r in feed}
    assert {r[:5] for r in stands.values() if not r.withdrawn} == {tuple(r) for r in decisions.state_changes(spark, odd).collect()}
    assert any(r.withdrawn for r in feed) == (order != "log")
    assert len({(r.seq, r.old_state, r.new_state, r.withdrawn, r.step) for r in feed}) == len(feed)
    invalid = spark.read.parquet(os.path.join(out, "quarantine"))
    assert invalid.count() == invalid.select("seq").distinct().count() > 0
    outcomes = jobs.latest_outcomes(spark, out).drop("moderator_id", "issued_at", "state_index")
    _same(outcomes, decisions.command_outcomes(spark, odd))


@pytest.mark.parametrize("order", ["log", "mixed"])
def test_versioned_change_stream_equals_batch(spark, odd, scratch, order):
    src, out, ck = (os.path.join(scratch, d) for d in ["src", "out", "ck"])
    pieces = _arriving(_pieces(read_table(spark, odd, "decisions"), ["seq"]), order)
    thresholds = read_table(spark, odd, "thresholds")
    _run(pieces, src, lambda: versioned.state_changes(spark, src, history(spark, odd), thresholds, out, ck))
    want = versions.versioned_state_changes(spark, odd)
    assert want.count() > 0
    _same(jobs.latest_changes(spark, out), want)


@pytest.mark.parametrize(("order", "compact_every"), [("log", 8), ("reversed", 2), ("mixed", 8)])
def test_reconcile_stream_equals_batch(spark, odd, scratch, order, compact_every):
    src, out, ck = (os.path.join(scratch, d) for d in ["src", "out", "ck"])
    pieces = _arriving(_pieces(read_table(spark, odd, "revision_edits"), ["seq"]), order)
    thresholds = read_table(spark, odd, "thresholds")
    _run(
        pieces, src,
        lambda: jobs.reconcile_stages(spark, src, history(spark, odd), thresholds, out, ck, compact_every=compact_every),
    )
    _same(history_state.current(spark, out, "published"), versions.reconcile_stages(spark, odd))
    _same(history_state.current(spark, out, "history"), versions.apply_revision_edits(spark, odd))
    assert not {"title", "body"} & set(spark.read.parquet(os.path.join(out, "layer", "history")).columns)


def test_queue_count_stream_equals_batch(spark, odd, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ["src", "out", "ck"])
    pieces = _pieces(read_table(spark, odd, "submissions"), ["created", "item_type", "id"])
    thresholds = read_table(spark, odd, "thresholds")
    _run(pieces, src, lambda: jobs.queue_counts(spark, src, thresholds, out, ck))
    want = cl.classify(records(spark, odd), thresholds).groupBy("item_type", "state").agg(
        F.count(F.lit(1)).alias("records")
    )
    _same(jobs.read_latest(spark, out), want)


def test_a_delivery_of_several_files_is_one_step(spark, odd, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ["src", "out", "ck"])
    recs = cl.classify(records(spark, odd), read_table(spark, odd, "thresholds"))
    read_table(spark, odd, "decisions").repartition(3).write.parquet(src)
    jobs.command_outcomes(spark, src, recs, out, ck, max_files=3).awaitTermination()
    assert len(jobs.batches.committed_batches(spark, f"{out}/outcomes")) == 1
    got = jobs.latest_outcomes(spark, out).drop("moderator_id", "issued_at", "state_index")
    _same(got, decisions.command_outcomes(spark, odd))
