"""Jobs that rewrite whole tables, and the comparison of waiting edits, by the rules they promise."""

import os

import pytest

from moderato.plans import decisions, review, upkeep, versions
from moderato.policy import with_policy
from moderato.sources.tables import history, read_table, records
from tests.frames import spark_rows


def _again(spark, odd, made, paths):
    columns = {n: read_table(spark, odd, n).columns for n in ("submissions", "revisions", "thresholds")}
    tables = {"submissions": "records", "revisions": "history", "thresholds": "thresholds"}
    return made(odd, **{n: spark.read.parquet(paths[p]).select(*columns[n]) for n, p in tables.items() if p in paths})


def test_new_thresholds_change_no_public_content(spark, odd, made, scratch):
    after = _again(spark, odd, made, upkeep.run_migrate_policy(spark, odd, os.path.join(scratch, "moved")))
    assert upkeep.migrate_policy(spark, odd).where("changed").count() > 0
    assert upkeep.migrate_policy(spark, after).where("changed").count() == 0
    shown = ["item_type", "id", "version", "title", "body"]
    old, new = (spark_rows(versions.approved_content(spark, r).select(*shown))[1] for r in (odd, after))
    assert old == new


def test_purged_author_is_gone(spark, odd, made, scratch):
    paths = upkeep.run_purge_author(spark, odd, os.path.join(scratch, "purged"))
    after = _again(spark, odd, made, paths)
    affected = upkeep.purge_author(spark, odd)
    assert affected.count() > 0
    assert affected.where("new_version > old_version").count() == 0
    assert upkeep.purge_author(spark, after).count() == 0
    assert spark.read.parquet(paths["live"]).where("author_id = 1").count() == 0


def _common(a, b):
    return len(os.path.commonprefix([a, b]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_changes(spark, request, which):
    root = request.getfixturevalue(which)
    whole = versions.join_version_parts(spark, root).join(
        history(spark, root).select("item_type", "id", "version", "body"), ["item_type", "id", "version"]
    )
    fields = {(r.item_type, r.id, r.version): r for r in whole.collect()}
    live = {(r.item_type, r.id): r.version for r in versions.live_snapshot(spark, root).collect()}
    queued = versions.versioned_unapproved(spark, root).select("item_type", "id", "version")
    queued = queued.unionByName(versions.versioned_spam(spark, root).select("item_type", "id", "version"))
    expected = {}
    for kind, i, version in queued.collect():
        old, new = fields.get((kind, i, live.get((kind, i)))), fields[kind, i, version]
        names = [n for n in ("title", "body", "attachment", "categories") if (old and old[n]) != new[n]]
        a, b = (old and old.body) or "", new.body or ""
        start = _common(a, b)
        a, b = a[start:], b[start:]
        end = _common(a[::-1], b[::-1])
        expected[kind, i] = (live.get((kind, i)), version, names, start, a[: len(a) - end], b[: len(b) - end])
    got = review.review_changes(spark, root).collect()
    assert len(got) == len(expected)
    assert {(r.item_type, r.id): tuple(r)[2:] for r in got} == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tune_spam_thresholds(spark, request, which):
    root = request.getfixturevalue(which)
    scores = {(r.item_type, r.id, None): r.spam_score for r in records(spark, root).collect()}
    scores |= {(r.item_type, r.id, r.version): r.spam_score for r in history(spark, root).collect()}
    outcomes = [(r.seq, (r.item_type, r.id, None), r) for r in decisions.command_outcomes(spark, root).collect()]
    outcomes += [(r.seq, (r.item_type, r.id, r.target_version), r) for r in versions.versioned_command_outcomes(spark, root).collect()]
    last = {}
    for _, item, r in sorted(outcomes, key=lambda x: x[0]):
        if r.outcome == "applied" and r.command in ("approve", "isham", "isspam"):
            last[item] = r.command == "isspam"
    types = spark.createDataFrame(sorted({(i[0],) for i in last}), "item_type string")
    expected = {}
    for t in with_policy(types, read_table(spark, root, "thresholds")).collect():
        items = [(scores[i], bad) for i, bad in last.items() if i[0] == t.item_type]
        rows = []
        for limit in {s for s, _ in items if s is not None and 0 < s < float("inf")} | {t.t_spam}:
            reached = [s is not None and s >= limit for s, _ in items]
            missed = sum(bad and not r for r, (_, bad) in zip(reached, items))
            wrong = sum(r and not bad for r, (_, bad) in zip(reached, items))
            rows.append((limit, missed, wrong, missed + wrong, limit == t.t_spam))
        best = min(rows, key=lambda r: (r[3], -r[0]))
        expected |= {(t.item_type, r[0]): (*r[1:], r is best) for r in rows}
    got = review.tune_spam_thresholds(spark, root).collect()
    assert len(got) == len(expected)
    assert {(r.item_type, r.threshold): tuple(r)[2:] for r in got} == expected
