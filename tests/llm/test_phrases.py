"""Phrases against counts of every run of words."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from moderato.llm import phrases
from moderato.llm.common import read


def brute(docs, least=30, top=2000):
    f, n = defaultdict(Counter), Counter()
    for text, lang in ((t, "und" if lang is None else lang) for t, lang in docs):
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        rows = []
        for p, a in found.items():
            if 100 * around[p] < 80 * a or not around[p]:
                score, _, left, right = min(
                    (2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))
                )
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def run(docs, **options):
    return sorted(map(tuple, phrases.collocations(docs, **options).collect()))


def test_given_documents(spark, sf001):
    docs = read(spark, sf001, "documents")
    expected = brute([tuple(r) for r in docs.select("text", "lang").collect()])
    assert len(expected) >= 50
    assert run(docs) == expected
    assert run(docs.repartition(20), ranked=40) == expected


def test_odd_rows(spark):
    chance = random.Random(4)
    words = ["New", "YORK", "city", "É", "l'eau", " x", "the", "\x1c"]
    docs = [(" ".join(chance.choices(words, k=9)) + chance.choice(".\n\r\t  ") + "new york city hall", "en") for _ in range(300)]
    docs += [(None, "en"), ("", None), ("a b " * 50_000, None), ("a b c, " * 40, "und"), ("x y", ""), ("x\ty\x0bx  y\n" * 20, "")]
    frame = spark.createDataFrame([(t, lang, 1, ["w"]) for t, lang in docs], "text string, lang string, n int, words array<string>")
    expected = brute(docs)
    assert {r[0] for r in expected} == {"en", "und", ""}
    assert run(frame) == expected
    assert run(frame, top=3) == brute(docs, top=3)
    assert run(frame.limit(0)) == []


def test_full_and_sparse_tiles():
    chance = np.random.default_rng(2)
    a = np.concatenate([chance.integers(0, 900, 300_000), chance.integers(0, 10**6, 1000), np.array([1 << 62] * 5)])
    b = np.concatenate([chance.integers(1100, 1900, 300_000), chance.integers(0, 10**6, 1000), np.arange(5)])
    got = phrases.pair_counts(a, b)
    assert Counter(dict(zip(zip(got["a"], got["b"], strict=True), got["n"], strict=True))) == Counter(zip(a, b, strict=True))


def test_counting_pairs_takes_little_memory():
    chance = np.random.default_rng(1)
    a, b = chance.integers(0, 10**6, (2, 500_000))
    tracemalloc.start()
    try:
        got = phrases.pair_counts(a, b)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert got["n"].sum() == len(a)
    assert most < 64 * len(a)
