"""Reference SQL of the jobs, run with DuckDB over the same Parquet tables.

Each ``<job>.sql`` beside an operator module states in plain SQL what the job
returns. ``reference_sql`` finds it; the tests run it with DuckDB and compare
the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_HERE.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text()
