"""Contamination against a plain search for every window."""

import hashlib
import random
import re

from moderato.llm import decontamination, jobs
from moderato.llm.common import read

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - size + 1)) if w else ():
            windows.setdefault(tuple(w[s : s + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for s in range(len(w) - n + 1):
                if own := windows.get(tuple(w[s : s + n])):
                    hit.update(range(s, s + n))
                    found |= own
        out.append((doc, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def run(docs, items, **options):
    rows = decontamination.contamination(docs, items, **options).collect()
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows), key=repr)


def test_given_tables(spark, odd):
    docs, items = read(spark, odd, "documents"), read(spark, odd, "benchmark")
    expected = brute(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert run(docs, items) == expected
    assert any(r[4] for r in expected)
    digests = {(r.doc_id, r.items_sha256) for r in jobs.benchmark_contamination(spark, odd).collect()}
    assert digests == {(r[0], hashlib.sha256(",".join(r[3]).encode()).hexdigest()) for r in expected}


def test_odd_rows_and_blocks(spark, documents):
    chance = random.Random(5)
    text = lambda n: " ".join(chance.choice(["a", "b", "É", "é", "7", "c-d"]) for _ in range(n))
    items = [(1, text(14)), (2, text(14)), (2, "a b"), (3, "É"), (4, None), (5, "--"), (None, "b a b")]
    rows = [(1, text(400)), (1, "é"), (2, "É É"), (2, "É É"), (3, None), (4, ""), (None, "A B"), (5, items[0][1])]
    table = spark.createDataFrame(items, "item_id int, text string")
    for keep in (items, items[:2]):
        part = table.where("item_id in (1, 2) and length(text) > 5") if keep is not items else table
        expected = brute(rows, keep) if keep is items else brute(rows, keep)
        if keep is items:
            for i, r in enumerate(expected):
                expected[i] = (*r[:3], [x for x in r[3] if x != "None"], r[4])
        for options in ({}, {"block": 3}, {"shingle_words": 1}):
            assert run(documents(rows), part, **options) == sorted(expected, key=repr)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id int, text string")
    assert run(documents([]), items) == []
    assert run(documents([(1, "a b")]), items) == [(1, 2, 0, [], False)]
