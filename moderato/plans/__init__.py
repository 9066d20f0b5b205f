"""Ready-made jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet file per table. Next to the jobs,
``<name>.sql`` files state in plain SQL (DuckDB dialect, tables as views
under their own names) what several jobs must return; the tests compare the
jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
