"""Commands on versioned records against a fold written out step by step, for logs made up here."""

import random

import pytest

from moderato.operators.versioned_replay import replay_versioned

SPAM, MODERATION = 8.0, 2.0
COMMANDS = ["approve", "unapprove", "isspam", "isham", "Approve", None]
QUEUES = ["approved", "approved_if_latest", "unapproved", "spam", "any", "ANY", None]


def _state(scores):
    s, m = scores
    return "spam" if s is not None and s >= SPAM else "approved" if m is not None and m >= MODERATION else "unapproved"


def _fold(versions, log):
    """Outcomes by seq and the versions left; ``versions`` maps record and version to two scores."""
    versions, outcomes = dict(versions), {}
    for seq, record, command, queue in sorted(set(log), key=lambda c: c[0]):
        mine = sorted(v for r, v in versions if r == record)
        live = max((v for v in mine if _state(versions[record, v]) == "approved"), default=None)
        stage = mine[-1] if mine else None
        waiting = stage is not None and live != stage
        target = {
            "approved": live,
            "approved_if_latest": live if live == stage else None,
            "unapproved": stage if waiting and _state(versions[record, stage]) == "unapproved" else None,
            "spam": stage if waiting and _state(versions[record, stage]) == "spam" else None,
            "any": stage,
        }.get(queue)
        if command not in ("approve", "unapprove", "isspam", "isham", "delete") or queue not in QUEUES[:5]:
            outcomes[seq] = (record, "invalid_command", None, None, None)
        elif target is None:
            outcomes[seq] = (record, "not_found", None, None, None)
        else:
            s, m = versions.pop((record, target))
            before, after = _state((s, m)), "deleted"
            if command != "delete":
                new = {"approve": (0.0, MODERATION), "unapprove": (s, 0.0), "isspam": (SPAM, 0.0), "isham": (0.0, m)}
                versions[record, target] = new[command]
                after = _state(new[command])
            outcomes[seq] = (record, "applied", target, before, after)
    return outcomes, versions


def _made(seed, deletes):
    """Record 1 has a third of all commands and many versions; record 9 has commands but no version."""
    rng = random.Random(seed)
    score = lambda top: rng.choice([None, 0.0, top / 2, top, top + 1])
    versions = {(1, v): (score(SPAM), score(MODERATION)) for v in range(1, 25) if v % 5}
    versions |= {(r, v): (score(SPAM), score(MODERATION)) for r in range(2, 8) for v in range(1, 4)}
    log = []
    for seq in range(360):
        record = rng.choice([1, 1, 1, 2, 3, 4, 5, 9])
        command = "delete" if rng.random() < deletes else rng.choice(COMMANDS)
        log += [(seq * 3, record, command, rng.choice(QUEUES))] * rng.choice([1, 1, 1, 2])
    return versions, log


@pytest.mark.parametrize("seed, deletes, chunk", [(1, 0.02, 40), (3, 0.1, 20)])
def test_long_logs_equal_a_fold(spark, seed, deletes, chunk):
    versions, log = _made(seed, deletes)
    history = spark.createDataFrame(
        [("WikiPage", r, v, s, m, SPAM, MODERATION) for (r, v), (s, m) in versions.items()],
        "item_type string, id long, version long, spam_score double, moderation_score double, t_spam double, t_mod double",
    )
    commands = spark.createDataFrame(
        [(seq, "WikiPage", r, c, q, None, None) for seq, r, c, q in log],
        "seq long, item_type string, id long, command string, expected_state string, moderator_id long, issued_at timestamp",
    )
    replay = replay_versioned(history, commands, chunk)
    outcomes, left = _fold(versions, log)
    got = replay.outcomes.select("seq", "id", "outcome", "target_version", "state_before", "state_after").collect()
    assert len(got) == len(outcomes)
    assert {r[0]: tuple(r)[1:] for r in got} == outcomes
    scores = replay.scores.collect()
    assert len(scores) == len(left)
    assert {(r.id, r.version): (r.spam_score, r.moderation_score) for r in scores} == left
