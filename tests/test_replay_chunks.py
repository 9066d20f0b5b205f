"""The command replay gives the same answer however busy records are cut up."""

import pytest

from moderato.operators import classify as cl
from moderato.operators.replay import replay_commands
from moderato.plans.decisions import plain_commands
from moderato.sources.tables import read_table, records


def _replay(spark, root, chunk):
    recs = cl.classify(records(spark, root), read_table(spark, root, "thresholds"))
    rep = replay_commands(recs, plain_commands(spark, root), chunk_size=chunk)
    outcomes = sorted(tuple(r) for r in rep.outcomes.drop("issued_at").collect())
    table = sorted(
        (r.item_type, r.id, r.spam_score, r.moderation_score, r.state)
        for r in rep.table.collect()
    )
    return outcomes, table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hot_record_chunks_match_single_fold(spark, request, which):
    root = request.getfixturevalue(which)
    whole = _replay(spark, root, 1_000_000)
    assert _replay(spark, root, 8) == whole
    assert _replay(spark, root, 3) == whole


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = _replay(spark, sf001, 1024)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _replay(spark, sf001, 1024) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
