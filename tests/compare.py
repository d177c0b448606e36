"""Comparing a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, is_json: bool):
    if v is None:
        return None
    if is_json:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    return v


def normalise(rows, cols, json_cols=()):
    idx = [c in json_cols for c in cols]
    return Counter(tuple(_norm(v, j) for v, j in zip(r, idx)) for r in rows)


def assert_same(spark_df, sql: str, folder: str, json_cols=(), ordered: bool = False):
    cols = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    dcols, want_rows = duck_rows(sql, folder)
    assert list(dcols) == list(cols), (dcols, cols)
    if ordered:
        got = [tuple(_norm(v, c in json_cols) for v, c in zip(r, cols)) for r in got_rows]
        want = [tuple(_norm(v, c in json_cols) for v, c in zip(r, cols)) for r in want_rows]
        assert got == want
        return
    got, want = normalise(got_rows, cols, json_cols), normalise(want_rows, cols, json_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
