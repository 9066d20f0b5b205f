"""The filter audit against filters that are run one after another, in every order."""

import re
from collections import Counter
from itertools import permutations

import numpy as np

from moderato.llm import filter_audit as fa
from moderato.llm.common import read


def brute(docs, labels):
    """``docs``: (doc_id, text, lang); ``labels``: (doc_id, quality, toxic)."""
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and smallest[text] < i,
        }
        rows.append((i, lang or "", {f for f, x in fails.items() if x}))
    out, shapley = {}, Counter()
    for part in {r[1] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[1] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[2]]
                left = [r for r in left if f not in r[2]]
                failing = [r for r in rows if r[1] == part and f in r[2]]
                shapley[part, f] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(len(r[2]) == 1 for r in failing),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                )
    return sorted((*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items())


def run(docs, labels):
    return sorted(map(tuple, fa.audit_filters(docs, labels).collect()))


def test_given_documents(spark, odd):
    docs, labels = read(spark, odd, "documents"), read(spark, odd, "labels")
    expected = brute(docs.select("doc_id", "text", "lang").collect(), labels.select("doc_id", "quality", "toxic").collect())
    assert run(docs, labels) == expected


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    many = " ".join(f"w{i}" for i in range(120))
    docs = [
        (1, None, "en"), (2, "", "en"), (None, "", None), (3, many, None), (3, many, None), (4, many, "de"),
        (None, many, "de"), (5, "LOUD " * 100, "de"), (6, "# " + many, "de"), (7, long, "en"), (8, "a b É ", ""),
    ]
    labels = [(3, 1, 0), (3, 1, 1), (4, 1, None), (5, 0, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, True, 1) for d in docs], "doc_id long, text string, lang string, good boolean, part int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = run(frame, marks)
    assert got == brute(docs, labels)
    assert len(got) == 3 * 600
    assert run(frame.limit(0), marks) == []


def test_place_counts():
    chance = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1001):
        words = chance.integers(0, 2**32, n, dtype=np.uint32)
        assert fa.place_counts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]
