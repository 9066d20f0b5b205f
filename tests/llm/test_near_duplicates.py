"""Groups of near copies against a comparison of all pairs."""

import random
import re

from moderato.llm import near_duplicates as nd
from moderato.llm.common import read


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_shingle[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def run(docs, **options):
    return sorted(map(tuple, nd.near_duplicates(docs, **options).collect()))


def test_given_documents(spark, odd):
    docs = read(spark, odd, "documents")
    expected = brute([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert run(docs) == expected
    assert sum(r[0] != r[2] for r in expected) > 20


def test_chains_of_copies_and_odd_rows(spark, documents):
    chance = random.Random(2)
    text = [f"w{chance.randrange(300)}" for _ in range(60)]
    rows = [(100, None), (101, ""), (102, "a b"), (103, "A  b"), (104, "a b c"), (105, "É a"), (106, "é a")]
    for i in range(60):  # each copy changes a little of the one before, so the ends are far apart
        text = list(text)
        text[chance.randrange(60)] = f"x{i}"
        rows.append((chance.randrange(10_000, 10**6), " ".join(text)))
        if i % 7 == 0:
            rows.append((i, " ".join(text)))
            rows.append((200 + i, " ".join(text[: 40 + i // 4])))
    expected = brute(rows)
    assert run(documents(rows)) == expected
    assert run(documents(rows), sample_documents=0, small=0) == expected


def test_empty_table(spark, documents):
    assert run(documents([])) == []


def test_large_regions_are_parted(spark, documents):
    chance = random.Random(5)
    rows = []
    for family in range(3):
        base = [f"w{family}.{chance.randrange(400)}" for _ in range(70)]
        for _ in range(60):  # copies of one text with few to many words changed
            text = list(base)
            for _ in range(chance.randrange(6)):
                text[chance.randrange(70)] = f"x{chance.randrange(10**6)}"
            rows.append((chance.randrange(10**9), " ".join(text)))
    mixed = [f"m{i}" for i in range(40)]
    for i in range(90):  # three kinds of text that all share a passage
        own = [f"k{i % 3}.{j}" for j in range(60)] if i % 4 else [f"o{i}.{j}" for j in range(60)]
        own[i % 60] = f"y{i}"
        rows.append((chance.randrange(10**9), " ".join(mixed + own)))
    expected = brute(rows)
    assert len({r[2] for r in expected}) < len(rows) - 100
    for most in (10**6, 3_000, 600):
        assert run(documents(rows), region_shingles=most) == expected


def test_hub_and_long_text(spark, documents):
    long = " ".join(f"v{i % 70_001}" for i in range(200_000))
    rows = [(1, long), (2, long + " end"), (3, long.upper()), (4, "end " * 100_000)]
    assert run(documents(rows)) == brute(rows)
