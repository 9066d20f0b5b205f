"""Random command logs: the parallel replay equals a plain sequential fold."""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moderato.operators import classify as cl
from moderato.operators.replay import replay_commands

T0 = datetime(2025, 1, 1)
SCORES = [None, 0.0, 1.0, 0.999999, 9.99, 10.0, 25.0, -1.0]
COMMANDS = ["approve", "unapprove", "isspam", "isham", "delete", "Approve", "publish", None]
EXPECTED = ["approved", "unapproved", "spam", "any", "approved_if_latest", " spam", None]


def state(s, m):
    if s is not None and s >= 10.0:
        return "spam"
    if m is not None and m >= 1.0:
        return "approved"
    return "unapproved"


def fold(records, log):
    """The expected answer: apply each command in seq order per record."""
    cur = {k: list(v) for k, v in records.items()}
    outcomes = {}
    for seq, key, exp, cmd in sorted(log):
        valid = cmd in ("approve", "unapprove", "isspam", "isham", "delete") and exp in (
            "approved", "unapproved", "spam", "any", "approved_if_latest")
        if not valid:
            outcomes[seq] = ("invalid_command", None, None)
            continue
        if key not in cur:
            outcomes[seq] = ("not_found", None, None)
            continue
        s, m = cur[key]
        before = state(s, m)
        guard = "approved" if exp == "approved_if_latest" else exp
        if guard != "any" and guard != before:
            outcomes[seq] = ("not_found", before, before)
            continue
        if cmd == "delete":
            del cur[key]
            outcomes[seq] = ("applied", before, "deleted")
            continue
        s, m = {"approve": (0.0, 1.0), "unapprove": (s, 0.0), "isspam": (10.0, 0.0), "isham": (0.0, m)}[cmd]
        cur[key] = [s, m]
        outcomes[seq] = ("applied", before, state(s, m))
    return outcomes, cur


logs = st.lists(
    st.tuples(
        st.integers(1, 5000),  # seq (made unique below)
        st.integers(0, 5),  # record id; 5 has no record
        st.sampled_from(EXPECTED),
        st.sampled_from(COMMANDS),
    ),
    min_size=1,
    max_size=60,
)
record_scores = st.lists(st.tuples(st.sampled_from(SCORES), st.sampled_from(SCORES)), min_size=5, max_size=5)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs, record_scores, st.integers(0, 3))
def test_parallel_replay_equals_sequential_fold(spark, raw_log, scores, busy):
    # Made-up log: record `busy` gets extra commands so that it is cut into ranges.
    seen, log = set(), []
    for seq, rid, exp, cmd in raw_log + [(7000 + 3 * i, busy, "any", c) for i, c in enumerate(["isspam", "isham", "approve"] * 4)]:
        if seq not in seen:
            seen.add(seq)
            log.append((seq, rid, exp, cmd))
    records = {rid: list(sc) for rid, sc in enumerate(scores)}
    recs = cl.classify(
        spark.createDataFrame(
            [("PageComment", rid, T0, s, m) for rid, (s, m) in records.items()],
            "item_type string, id bigint, created timestamp, spam_score double, moderation_score double",
        )
    )
    cmds = spark.createDataFrame(
        [(seq, "PageComment", rid, exp, cmd, None, T0) for seq, rid, exp, cmd in log],
        "seq bigint, item_type string, id bigint, expected_state string, command string, moderator_id bigint, issued_at timestamp",
    )
    rep = replay_commands(recs, cmds, chunk_size=2)
    want_outcomes, want_table = fold(records, log)
    got = {r.seq: (r.outcome, r.state_before, r.state_after) for r in rep.outcomes.collect()}
    assert got == want_outcomes
    table = {r.id: [r.spam_score, r.moderation_score] for r in rep.table.collect()}
    assert table == want_table
