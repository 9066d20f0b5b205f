"""Whole-site jobs against the simpler jobs they build on, run over tables made for that purpose."""

import os

import pytest

from moderato.plans import decisions, reference_sql, site, versions
from moderato.sources.tables import SCHEMAS, history, read_table, records
from tests.frames import duck, spark_rows


def _by_key(df, size):
    return {tuple(r)[:size]: tuple(r)[size:] for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_undo_moderator(spark, request, made, which):
    root = request.getfixturevalue(which)
    log = read_table(spark, root, "decisions")
    undone = made(root, decisions=log.where("moderator_id IS NULL OR moderator_id <> 101"))
    expected = []
    for job, size in ((decisions.moderate_batch, 2), (versions.moderate_versions_batch, 3)):
        old, new = _by_key(job(spark, root), size), _by_key(job(spark, undone), size)
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                s, m, state = new.get(key, (None, None, "deleted"))
                expected.append((*key, None)[:3] + (old.get(key, ("deleted",))[-1], state, s, m))
    got = [tuple(r) for r in site.undo_moderator(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rebuild_public_site(spark, request, made, scratch, which):
    root = request.getfixturevalue(which)
    edited = made(root, revisions=versions.apply_revision_edits(spark, root).select(*history(spark, root).columns))
    shown = {k[:2]: (None, *v[:2]) for k, v in _by_key(decisions.moderate_batch(spark, root), 2).items() if v[2] == "approved"}
    for (kind, i, version), (s, m, state) in _by_key(versions.moderate_versions_batch(spark, edited), 3).items():
        if state == "approved" and version > (shown.get((kind, i)) or (0,))[0]:
            shown[kind, i] = (version, s, m)
    public = site.rebuild_public_site(spark, root)
    assert _by_key(public.select("item_type", "id", "version", "spam_score", "moderation_score"), 2) == shown
    texts = {tuple(r)[:3]: tuple(r)[3:] for r in history(spark, edited).select("item_type", "id", "version", "title", "body", "author_id").collect()}
    texts |= {(r[0], r[1], None): tuple(r)[2:] for r in records(spark, root).select("item_type", "id", "title", "body", "author_id").collect()}
    for r in public.collect():
        assert texts[r.item_type, r.id, r.version] == (r.title, r.body, r.author_id)
    if which == "odd":
        paths = site.run_rebuild_public_site(spark, root, os.path.join(scratch, "site"))
        assert spark.read.parquet(paths["public"]).count() == len(shown)
        assert spark.read.parquet(paths["invalid_commands"]).count() > 0


def test_block_spam_authors_saves_by_key(spark, odd, made, scratch):
    paths = decisions.run_block_spam_authors(spark, odd, os.path.join(scratch, "blocked"))
    saved, marked = spark.read.parquet(paths["records"]), decisions.block_spam_authors(spark, odd)
    columns = ["item_type", "id", "spam_score", "moderation_score", "title", "tags"]
    assert spark_rows(saved.select(*columns))[1] == spark_rows(marked.select(*columns))[1]
    again = made(odd, submissions=saved.select(*SCHEMAS["submissions"].fieldNames()))
    assert spark_rows(decisions.block_spam_authors(spark, again))[1] == spark_rows(marked)[1]
    assert spark.read.parquet(paths["state_changes"]).where("new_state <> 'spam'").count() == 0
