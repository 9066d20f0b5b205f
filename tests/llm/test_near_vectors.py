"""Groups of near vectors against a comparison of all pairs."""

import numpy as np
import pytest

from moderato.llm import near_vectors as nv
from moderato.llm.common import read

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links int, node string"


def brute(rows, cosine=0.93):
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0.0]], dtype=np.float64)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    rows = [r if r[0] is not None else (None, None, None) for r in rows]
    units = [unit(v) if label is not None else None for _, v, label in rows]
    links = {i: set() for i in range(len(rows))}
    for i, u in enumerate(units):
        for j in range(i):
            w = units[j]
            if u is not None and w is not None and rows[i][2] == rows[j][2] and len(u) == len(w) and u @ w >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i, (name, _, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        least = min((rows[j][0] for j in reached), default=None) if name is not None else None
        out.append((name, len(links[i]), least, name == least))
    return sorted(out, key=str)


def run(df, **options):
    return sorted(map(tuple, nv.near_vectors(df, **options).collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 7, "x") for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def made_up():
    chance = np.random.default_rng(3)
    rows = []
    for label in range(3):
        centres = chance.standard_normal((40, 24))
        for c in centres:
            for _ in range(chance.integers(1, 6)):
                rows.append((c + 0.2 * chance.standard_normal(24), label))
        rows += [(centres[0] + 0.12 * chance.standard_normal(24), label) for _ in range(150)]
        rows += [(centres[1], label)] * 60
    ids = chance.permutation(10**6)[: len(rows)]
    return [(int(i), [float(np.float32(x)) for x in v], label) for i, (v, label) in zip(ids, rows, strict=True)]


def test_groups_and_copies(spark, made_up):
    expected = brute(made_up)
    assert sum(r[1] for r in expected) > 20_000
    assert run(table(spark, made_up)) == expected
    assert run(table(spark, made_up).repartition(40), block_rows=50, window=40) == expected


def test_given_vectors(spark, odd):
    rows = read(spark, odd, "embeddings")
    given = [tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()]
    assert run(rows) == brute(given)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], None),
        (5, None, 0), (6, [], 0), (7, [0.0, 0.0], 0), (8, [nan, 1.0], 0), (9, [inf, 1.0], 0), (10, [None, 1.0], 0),
        (11, [1.0, 0.0, 0.0], 0), (12, [1e-30, 0.0], 0), (13, [1e30, 1e29], 0), (None, [1.0, 0.0], 0),
    ]
    assert run(table(spark, rows)) == brute(rows)
    assert run(table(spark, [])) == []


def test_more_vectors_need_more_passes():
    few, many = (nv.passes_needed(n, 0.93, 32, 0.99) for n in (1_000, 10**9))
    assert 1 <= few < many < 200
