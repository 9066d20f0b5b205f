"""Hand-worked cases: states, commands, versioned views, edits, command logs, paging."""

from datetime import datetime

import pytest

from moderato.operators import classify as cl
from moderato.operators import marks
from moderato.operators import queues as q
from moderato.operators import versions as vs
from moderato.operators.replay import replay_commands
from moderato.operators.versioned_replay import replay_versioned

T0 = datetime(2025, 3, 1, 12, 0, 0)

# (id, spam_score, moderation_score, state, after approve, unapprove, isspam, isham)
STATE_CASES = [
    (1, 0.0, 0.0, "unapproved", "approved", "unapproved", "spam", "unapproved"),
    (2, 0.0, 1.0, "approved", "approved", "unapproved", "spam", "approved"),
    (3, 9.99, 0.99, "unapproved", "approved", "unapproved", "spam", "unapproved"),
    (4, 10.0, 0.0, "spam", "approved", "spam", "spam", "unapproved"),
    (5, 25.0, 5.0, "spam", "approved", "spam", "spam", "approved"),
    (6, None, 1.0, "approved", "approved", "unapproved", "spam", "approved"),
    (7, None, None, "unapproved", "approved", "unapproved", "spam", "unapproved"),
    (8, 10.0, None, "spam", "approved", "spam", "spam", "unapproved"),
    (9, -1.0, -1.0, "unapproved", "approved", "unapproved", "spam", "unapproved"),
    (10, float("nan"), 1.0, "approved", "approved", "unapproved", "spam", "approved"),
]

RECORD_SCHEMA = "item_type string, id bigint, created timestamp, spam_score double, moderation_score double"


@pytest.fixture
def records(spark):
    from moderato.sources.tables import null_nan

    rows = [("PageComment", c[0], T0, c[1], c[2]) for c in STATE_CASES]
    return null_nan(spark.createDataFrame(rows, RECORD_SCHEMA), "spam_score", "moderation_score")


def test_states(records):
    got = {r.id: r.state for r in cl.classify(records).collect()}
    assert got == {c[0]: c[3] for c in STATE_CASES}


@pytest.mark.parametrize("command,col", [("approve", 4), ("unapprove", 5), ("isspam", 6), ("isham", 7)])
def test_each_command_from_each_state(spark, records, command, col):
    recs = cl.classify(records)
    marked = marks.mark(recs, recs.select("item_type", "id"), command)
    assert {r.id: r.state for r in marked.collect()} == {c[0]: c[col] for c in STATE_CASES}
    # Applying a mark twice equals applying it once.
    again = marks.mark(marked.drop("hit"), recs.select("item_type", "id"), command)
    assert {r.id: r.state for r in again.collect()} == {c[0]: c[col] for c in STATE_CASES}


def test_flags_partition_the_table(records):
    flags = cl.state_flags(cl.classify(records)).collect()
    for r in flags:
        assert [r.is_approved, r.is_unapproved, r.is_spam].count(True) == 1


A, U, S, X = (0.0, 1.0), (0.0, 0.0), (10.0, 0.0), (10.0, 1.0)

HISTORIES = {
    1: ([U], None, 1, {"unapproved"}),
    2: ([A], 1, 1, {"approved", "approved_if_latest"}),
    3: ([A, U], 1, 2, {"approved", "unapproved"}),
    4: ([A, S], 1, 2, {"approved", "spam"}),
    5: ([A, A], 2, 2, {"approved", "approved_if_latest"}),
    6: ([U, A], 2, 2, {"approved", "approved_if_latest"}),
    7: ([S, U], None, 2, {"unapproved"}),
    8: ([X], None, 1, {"spam"}),
    9: ([A, S, A, U], 3, 4, {"approved", "unapproved"}),
}

HISTORY_SCHEMA = (
    "item_type string, id bigint, version bigint, created timestamp, last_edited timestamp, "
    "author_id bigint, spam_score double, moderation_score double, title string, body string"
)


def history_frame(spark, histories):
    rows = []
    for rid, (hist, *_rest) in histories.items():
        for v, (s, m) in enumerate(hist, start=1):
            rows.append(("WikiPage", rid, v, T0, T0, 1, s, m, f"t{rid}.{v}", f"b{rid}.{v}"))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_versioned_views(spark):
    snap = vs.snapshots(vs.classify_versions(history_frame(spark, HISTORIES), None))
    flags = {r.id: r for r in vs.flags(snap).collect()}
    for rid, (_, live, stage, views) in HISTORIES.items():
        assert flags[rid].live_version == live
        assert flags[rid].stage_version == stage
        assert flags[rid].has_approved_version == (live is not None)
        assert flags[rid].has_unapproved_version == (live is None or stage > live)
    for name in ["approved", "approved_if_latest", "unapproved", "spam"]:
        ids = {r.id for r in vs.view(snap, name).collect()}
        assert ids == {rid for rid, h in HISTORIES.items() if name in h[3]}, name
    assert {r.id for r in vs.view(snap, "any").collect()} == set(HISTORIES)


def test_views_shortcut_equals_join_form(spark):
    classified = vs.classify_versions(history_frame(spark, HISTORIES), None)
    snap = vs.snapshots(classified)
    live, stage = vs.live_rows(snap), vs.stage_rows(snap)
    for name in ["approved", "approved_if_latest", "unapproved", "spam", "any"]:
        a = {(r.id, r.version) for r in vs.view(snap, name).collect()}
        b = {(r.id, r.version) for r in vs.views_from_snapshots(live, stage, name).collect()}
        assert a == b, name


EDIT_SCHEMA = (
    "seq bigint, item_type string, id bigint, op string, version bigint, reset_scores boolean, "
    "spam_score double, moderation_score double, author_id bigint, title string, body string, edited_at timestamp"
)


def _live_stage(spark, hist):
    snap = vs.snapshots(vs.classify_versions(hist, None))
    return {r.id: (r.live_version, r.stage_version) for r in vs.flags(snap).collect()}


COMMAND_SCHEMA = "seq bigint, item_type string, id bigint, expected_state string, command string, moderator_id bigint, issued_at timestamp"

COMMAND_LOG = [
    (1, "unapproved", "approve", "applied", "approved", True),
    (2, "unapproved", "isspam", "not_found", "approved", False),
    (3, "approved", "approve", "applied", "approved", False),
    (4, "approved", "isspam", "applied", "spam", True),
    (5, "spam", "unapprove", "applied", "spam", False),
    (6, "spam", "isham", "applied", "unapproved", True),
    (7, "any", "publish", "invalid_command", None, False),
    (8, "unapproved", "delete", "applied", "deleted", False),
    (9, "any", "approve", "not_found", None, False),
]


@pytest.mark.parametrize("chunk", [1024, 2])
def test_command_log(spark, records, chunk):
    recs = cl.classify(records)
    cmds = spark.createDataFrame(
        [(seq, "PageComment", 1, exp, cmd, 5, T0) for seq, exp, cmd, *_ in COMMAND_LOG]
        # a delivered copy of one command changes nothing
        + [(4, "PageComment", 1, "approved", "isspam", 5, T0)],
        COMMAND_SCHEMA,
    )
    rep = replay_commands(recs, cmds, chunk_size=chunk)
    got = {r.seq: r for r in rep.outcomes.collect()}
    assert sorted(got) == [c[0] for c in COMMAND_LOG]
    for seq, _, _, outcome, after, _ in COMMAND_LOG:
        assert got[seq].outcome == outcome, seq
        if outcome == "applied":
            assert got[seq].state_after == after, seq
    changes = sorted(r.seq for r in rep.changes().collect())
    assert changes == [c[0] for c in COMMAND_LOG if c[5]]
    table = {r.id for r in rep.table.collect()}
    assert 1 not in table and len(table) == len(STATE_CASES) - 1


def test_versioned_command_moves_its_own_target(spark):
    hist = vs.classify_versions(history_frame(spark, {9: HISTORIES[9]}), None)
    cmds = spark.createDataFrame(
        [
            # Demoting Live (version 3) exposes version 1, which the next command hits.
            (1, "WikiPage", 9, "approved", "unapprove", None, T0),
            (2, "WikiPage", 9, "approved", "isspam", None, T0),
            (3, "WikiPage", 9, "approved", "approve", None, T0),
        ],
        COMMAND_SCHEMA,
    )
    rep = replay_versioned(hist, cmds)
    got = {r.seq: (r.outcome, r.target_version) for r in rep.outcomes.collect()}
    assert got == {1: ("applied", 3), 2: ("applied", 1), 3: ("not_found", None)}


PAGE_SCHEMA = "item_type string, id bigint, created timestamp, spam_score double, moderation_score double"


def test_paging_under_ties(spark):
    rows = [("PageComment", i, T0, 0.0, 0.0) for i in range(1, 10)]
    recs = cl.classify(spark.createDataFrame(rows, PAGE_SCHEMA))
    pages = [[r.id for r in q.page(recs, "unapproved", p).orderBy("position").collect()] for p in range(3)]
    assert pages == [[1, 2, 3, 4], [5, 6, 7, 8], [9]]
    # Approve 9: page 2 is empty and the clamp steps back to page 1.
    approved9 = marks.mark(recs, recs.where("id = 9").select("item_type", "id"), "approve").drop("hit")
    served = q.clamped_page(approved9.where("state = 'unapproved'"), 2).collect()
    assert sorted(r.id for r in served) == [5, 6, 7, 8] and {r.page for r in served} == {1}
    # Also approve 2: the refill of page 0 is id 5.
    approved2 = marks.mark(approved9, recs.where("id = 2").select("item_type", "id"), "approve").drop("hit")
    refill = q.refill(q.page(recs, "unapproved", 0), q.page(approved2, "unapproved", 0))
    assert [r.id for r in refill.collect()] == [5]


def test_full_ranking_matches_pages(spark):
    rows = [("PageComment", i, datetime(2025, 1, 1 + i % 5), 0.0, 0.0) for i in range(1, 60)]
    recs = cl.classify(spark.createDataFrame(rows, PAGE_SCHEMA))
    full = q.full_queues(recs).where("state = 'unapproved'").orderBy("position").collect()
    assert [r.position for r in full] == list(range(len(rows)))
    concatenated = []
    for p in range(15):
        concatenated += [r.id for r in q.page(recs, "unapproved", p).orderBy("position").collect()]
    assert concatenated == [r.id for r in full]


def test_search_ignores_case_and_keeps_white_space(spark):
    bodies = ["Click HERE now", "click  here", None, "CLICK here", "nothing"]
    rows = [("PageComment", i, T0, 0.0, 0.0, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, PAGE_SCHEMA + ", body string")
    hits = cl.search(df, "unapproved", cl.contains_ignore_case("body", "click here"))
    assert sorted(r.id for r in hits.collect()) == [0, 3]


def test_policy_rejects_negative_threshold(spark, records):
    from moderato.policy import PolicyError

    bad = spark.createDataFrame([("PageComment", -1.0, 10.0)], "item_type string, moderation_threshold double, spam_threshold double")
    with pytest.raises(PolicyError):
        cl.classify(records, bad)


def test_zero_threshold_means_default(spark, records):
    zero = spark.createDataFrame([("PageComment", 0.0, None)], "item_type string, moderation_threshold double, spam_threshold double")
    a = {r.id: r.state for r in cl.classify(records, zero).collect()}
    b = {r.id: r.state for r in cl.classify(records).collect()}
    assert a == b


def test_filters_reach_the_scan(spark, sf001):
    from moderato.sources.tables import read_table

    df = cl.filter_view(read_table(spark, sf001, "submissions"), "spam").select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(spam_score), GreaterThanOrEqual(spam_score,10.0)]" in plan
    assert "ReadSchema: struct<id:bigint,spam_score:double>" in plan


def test_upsert_replaces_rows_by_key(spark):
    from moderato.sources.writers import upsert

    cur = spark.createDataFrame([("PageComment", 1, 0.0), ("PageComment", 2, 0.0)], "item_type string, id bigint, spam_score double")
    new = spark.createDataFrame([("PageComment", 2, 10.0), ("PageComment", 3, 1.0)], "item_type string, id bigint, spam_score double")
    got = sorted(tuple(r) for r in upsert(cur, new, ["item_type", "id"]).collect())
    assert got == [("PageComment", 1, 0.0), ("PageComment", 2, 10.0), ("PageComment", 3, 1.0)]


def test_read_view_pushes_the_view_into_the_scan(spark, sf001):
    import os

    from moderato.sources.tables import read_view

    df = read_view(spark, os.path.join(sf001, "submissions.parquet"), "spam").select("id")
    assert "GreaterThanOrEqual(spam_score,10.0)" in df._jdf.queryExecution().executedPlan().toString()


def test_days_and_waits_do_not_depend_on_the_session_time_zone(spark, sf001):
    from moderato.plans import decisions, queues, reports

    def snapshot():
        return (
            sorted(tuple(r) for r in reports.daily_intake_by_state(spark, sf001).collect()),
            sorted(tuple(r) for r in queues.pending_age_by_queue(spark, sf001).select("item_type", "oldest_wait_seconds").collect()),
            sorted(tuple(r) for r in decisions.daily_command_volume(spark, sf001).collect()),
        )

    utc = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_recommended_conf_sizes_partitions():
    from moderato.session import recommended_conf

    conf = recommended_conf(100 * 1024**4, "hdfs:///shared/ck")
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert recommended_conf(1, "/x")["spark.sql.shuffle.partitions"] == "200"
