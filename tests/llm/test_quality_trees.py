"""Tree scores on held-out documents and odd rows."""

import numpy as np

from moderato.llm import jobs, quality_trees
from moderato.llm.common import read


def test_held_out_labels(spark, sf01):
    scored = jobs.quality_scores(spark, sf01).join(read(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    assert len(scored) > 50
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)


def test_boosting_learns_an_interaction():
    chance = np.random.default_rng(0)
    x = chance.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality_trees.boost(x[:2000], y[:2000], trees=60, depth=3, rate=0.3, bins=16)
    assert np.mean((trees.score(x[2000:]) > 0.5) == y[2000:]) > 0.95


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (9, 1)], "doc_id bigint, quality int")
    rows = [(1, "some good text"), (2, None), (3, ""), (3, ""), (None, "x " * 50_000)]
    got = quality_trees.score_quality(documents(rows), labels).collect()
    assert len(got) == 5
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert {r.score for r in quality_trees.score_quality(documents(rows), labels.limit(0)).collect()} == {0.5}
    assert quality_trees.score_quality(documents([]), labels).count() == 0
