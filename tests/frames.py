"""Helpers to compare Spark results with plain SQL run in DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = [
    "submissions",
    "revisions",
    "revision_extras",
    "thresholds",
    "decisions",
    "revision_edits",
    "guestbook_entries",
]


class Result:
    """Column names and rows of a DuckDB query, as plain Python values."""

    def __init__(self, columns, data):
        self.columns = columns
        self.data = data


def duck(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if pd.isna(v):
        return None
    return v


def rows(res: Result) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in res.data]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    data = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(data, key=repr)


def assert_same(df, expected: Result):
    cols, got = spark_rows(df)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    want = rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
