"""Estimating jobs against exact answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from moderato.plans import reports
from moderato.plans.states import _classified
from moderato.sources.tables import distinct_commands, read_table

REFERENCE_MICROS = 1767225600 * 1_000_000  # 2026-01-01T00:00:00Z


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pending_age_quantiles_are_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.item_type: r for r in reports.approx_pending_age_quantiles(spark, root).collect()}
    waits = {}
    for r in _classified(spark, root).where("state = 'unapproved'").select("item_type", F.unix_micros("created").alias("c")).collect():
        waits.setdefault(r.item_type, []).append((REFERENCE_MICROS - r.c) // 1_000_000)
    assert set(got) == set(waits)
    for t, ws in waits.items():
        n = len(ws)
        assert got[t].pending == n
        for q, v in [(0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)]:
            assert v in ws
            at_or_below = sum(1 for w in ws if w <= v)
            assert q * n - 0.01 * n - 1 <= at_or_below <= q * n + 0.01 * n + 1, (t, q)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_targets_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    cmds = distinct_commands(read_table(spark, root, "decisions"))
    n = cmds.count()
    true = {(r.item_type, r.id): r.c for r in cmds.groupBy("item_type", "id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r.item_type, r.id): r.commands for r in reports.approx_top_targets(spark, root).collect()}
    for key, c in true.items():
        if c >= 0.01 * n:
            assert key in got
    for key, c in got.items():
        assert true[key] >= 0.005 * n
        assert abs(c - true[key]) <= 0.001 * n


def test_top_targets_summary_is_bounded(spark):
    from moderato.operators.sketches import misra_gries

    # Made-up log: one key takes a third of the rows, the rest are all distinct.
    rows = [("PageComment", 7)] * 3000 + [("PageComment", 1000 + i) for i in range(6000)]
    df = spark.createDataFrame(rows, "item_type string, id bigint").repartition(4)
    summary = misra_gries(df, ["item_type", "id"], 100).collect()
    assert len(summary) <= 4 * 100
    merged = sum(r._count for r in summary if r.id == 7)
    assert 3000 - 9000 / 101 <= merged <= 3000


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_authors_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    c = _classified(spark, root)
    exact = {
        (r.item_type, r.state): r.a
        for r in c.groupBy("item_type", "state").agg(F.countDistinct("author_id").alias("a")).collect()
    }
    got = {(r.item_type, r.state): r.authors for r in reports.approx_distinct_authors_by_state(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_spam_model_learns_when_labels_follow_content(spark):
    from moderato.operators import scoring

    # Made-up records: spam bodies carry a link and sales words, others talk
    # about the product; a fifth of the labels are flipped at random.
    import random

    rnd = random.Random(5)
    recs, cmds = [], []
    for i in range(1200):
        spam = rnd.random() < 0.5
        words = ["cheap", "pills", "offer", "winner", "click"] if spam else ["battery", "screen", "works", "arrived", "size"]
        body = " ".join(rnd.choice(words) for _ in range(12)) + (f" http://x{i}.invalid" if spam and rnd.random() < 0.7 else "")
        recs.append(("ProductReview", i, None, None, 5.0, 2.0, "title", body))
        label = spam if rnd.random() > 0.2 else not spam
        cmds.append((i, "ProductReview", i, "isspam" if label else "isham"))
    rec_df = spark.createDataFrame(
        recs, "item_type string, id bigint, spam_score double, moderation_score double, t_spam double, t_mod double, title string, body string"
    )
    cmd_df = spark.createDataFrame(cmds, "seq bigint, item_type string, id bigint, command string")
    train_ids = rec_df.where("id % 5 <> 0")
    model = scoring.fit(train_ids, cmd_df)
    held = scoring.score(model, rec_df.where("id % 5 = 0")).join(scoring.labels(cmd_df), ["item_type", "id"])
    acc = held.select(F.avg(((F.col("spam_probability") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.72


def test_spam_model_on_the_tables_is_no_worse_than_the_prior(spark, odd):
    from moderato.operators import scoring
    from moderato.plans.decisions import _policy_records
    from moderato.sources.tables import KEY

    recs = _policy_records(spark, odd)
    cmds = distinct_commands(read_table(spark, odd, "decisions"))
    labelled = recs.join(scoring.labels(cmds), KEY).persist()
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    train, test = train.persist(), test.persist()
    model = scoring.fit(train.drop("label"), cmds.join(train.select(*KEY), KEY, "left_semi"))
    scored = scoring.score(model, test.drop("label")).join(test.select(*KEY, "label"), KEY)
    acc = scored.select(
        F.avg(((F.col("spam_probability") >= 0.5).cast("double") == F.col("label")).cast("double"))
    ).first()[0]
    base = test.select(F.avg("label")).first()[0]
    assert acc >= max(base, 1 - base) - 0.05
    assert scored.where("spam_probability < 0 OR spam_probability > 1").count() == 0
    assert not math.isnan(acc)
