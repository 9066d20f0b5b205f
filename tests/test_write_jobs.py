"""Jobs that write datasets: outputs land in new folders and match the lazy jobs."""

import os

import pytest
from pyspark.sql import functions as F

from moderato.operators.hooks import deliver
from moderato.plans import decisions, intake, queues, versions
from moderato.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_moderate_batch_writes_every_output(spark, sf001, scratch):
    out = os.path.join(scratch, "run")
    paths = decisions.run_moderate_batch(spark, sf001, out)
    table = spark.read.parquet(paths["records"])
    assert {"title", "body", "tags", "origin", "state"} <= set(table.columns)
    assert _rows(table.select("item_type", "id", "spam_score", "moderation_score", "state")) == _rows(
        decisions.moderate_batch(spark, sf001)
    )
    outcomes = spark.read.parquet(paths["command_outcomes"])
    quarantine = spark.read.parquet(paths["quarantine"])
    assert quarantine.count() == outcomes.where("outcome = 'invalid_command'").count() > 0
    assert spark.read.parquet(paths["state_changes"]).count() == decisions.state_changes(spark, sf001).count()
    # A rerun writes the same rows into another new folder; the old one is refused.
    again = decisions.run_moderate_batch(spark, sf001, os.path.join(scratch, "rerun"))
    assert _rows(spark.read.parquet(again["state_changes"])) == _rows(spark.read.parquet(paths["state_changes"]))
    with pytest.raises(Exception):
        decisions.run_moderate_batch(spark, sf001, out)


def test_ingest_quarantines_missing_keys(spark, odd, scratch):
    paths = intake.run_ingest_submissions(spark, odd, os.path.join(scratch, "ingest"))
    records = spark.read.parquet(paths["records"])
    assert records.count() == intake.ingest_submissions(spark, odd).count()
    assert records.where("spam_score IS NOT NULL AND isnan(spam_score)").count() == 0
    assert os.path.isdir(os.path.join(paths["records"], "item_type=PageComment"))


def test_attach_scores_and_export_write_new_datasets(spark, sf001, scratch):
    path = os.path.join(scratch, "guestbook")
    intake.attach_scores(spark, sf001, path)
    scored = spark.read.parquet(path)
    assert scored.where("spam_score = 0.0 AND moderation_score = 0.0").count() == scored.count() > 0
    export = os.path.join(scratch, "queues")
    queues.export_review_queues(spark, sf001, export)
    assert spark.read.parquet(export).count() == queues.review_queues(spark, sf001).count()
    assert any(p.startswith("item_type=") for p in os.listdir(export))


def test_history_jobs_write_history_parts_live_stage(spark, sf001, scratch):
    key = ["item_type", "id", "version"]
    given = spark.read.parquet(os.path.join(sf001, "revision_extras.parquet"))
    orphans = given.join(spark.read.parquet(os.path.join(sf001, "revisions.parquet")), key, "left_anti")
    for job in [versions.run_apply_revision_edits, versions.run_delete_version, versions.run_delete_all_versions]:
        paths = job(spark, sf001, os.path.join(scratch, job.__name__))
        hist = spark.read.parquet(paths["history"])
        parts = spark.read.parquet(paths["parts"])
        live = spark.read.parquet(paths["live"])
        # Only part rows that had no version to begin with stay unmatched.
        assert parts.join(hist, key, "left_anti").join(orphans, key, "left_anti").count() == 0
        assert live.join(hist, key, "left_anti").count() == 0
    edits = spark.read.parquet(os.path.join(sf001, "revision_edits.parquet"))
    bad = edits.where("op NOT IN ('append', 'amend', 'delete', 'delete_all')").count()
    q = spark.read.parquet(os.path.join(scratch, "run_apply_revision_edits", "quarantine"))
    assert q.count() == bad


def test_publish_and_reconcile_and_versioned_batch(spark, sf001, scratch):
    pub = versions.run_publish_versions(spark, sf001, os.path.join(scratch, "pub"))
    assert spark.read.parquet(pub["live"]).count() == versions.live_snapshot(spark, sf001).count()
    rec = versions.run_reconcile_stages(spark, sf001, os.path.join(scratch, "rec"))
    assert spark.read.parquet(rec["published"]).count() == versions.reconcile_stages(spark, sf001).count()
    vb = versions.run_moderate_versions_batch(spark, sf001, os.path.join(scratch, "vb"))
    hist = spark.read.parquet(vb["history"])
    assert hist.count() == versions.moderate_versions_batch(spark, sf001).count()
    assert "body" in hist.columns


def test_state_change_action_runs_once_per_notice(spark, sf001, scratch):
    seen = []
    log = os.path.join(scratch, "delivered")

    def action(df, delivery):
        seen.extend(r.seq for r in df.select("seq").collect())

    first = decisions.run_on_state_change(spark, sf001, log, action)
    assert first == len(seen) == decisions.on_state_change(spark, sf001).count()
    assert decisions.run_on_state_change(spark, sf001, log, action) == 0
    assert len(seen) == len(set(seen)) == first


def test_a_stopped_delivery_is_repeated_as_it_was(spark, scratch):
    log, calls = os.path.join(scratch, "delivered"), []

    def stopped(df, number):
        calls.append((number, sorted(r.seq for r in df.collect())))
        raise KeyboardInterrupt

    def action(df, number):
        calls.append((number, sorted(r.seq for r in df.collect())))

    first = spark.range(3).toDF("seq")
    with pytest.raises(KeyboardInterrupt):
        deliver(first, ["seq"], log, stopped)
    assert deliver(spark.range(5).toDF("seq"), ["seq"], log, action) == 5
    assert deliver(spark.range(5).toDF("seq"), ["seq"], log, action) == 0
    assert calls == [(0, [0, 1, 2]), (0, [0, 1, 2]), (1, [3, 4])]


def test_reconcile_updates_a_stored_snapshot(spark, sf001, made, scratch):
    edits = read_table(spark, sf001, "revision_edits")
    none = made(sf001, revision_edits=edits.limit(0))
    first = versions.run_reconcile_stages(spark, none, os.path.join(scratch, "first"))["published"]
    # scores changed by hand since: rows of untouched records must keep them
    stale = spark.read.parquet(first).withColumn("spam_score", F.lit(-7.0))
    stale.write.partitionBy("stage", "item_type").parquet(os.path.join(scratch, "stale"))
    paths = versions.run_reconcile_stages(spark, sf001, os.path.join(scratch, "next"), os.path.join(scratch, "stale"))
    key = ["stage", "item_type", "id", "version"]
    got = spark.read.parquet(paths["published"])
    assert _rows(got.select(*key)) == _rows(versions.reconcile_stages(spark, sf001).select(*key))
    touched = edits.where(F.col("op").isin("append", "amend", "delete", "delete_all")).select("item_type", "id")
    assert got.join(touched, ["item_type", "id"], "left_anti").where("spam_score <> -7").count() == 0
    assert got.join(touched, ["item_type", "id"], "left_semi").where("spam_score = -7").count() == 0
