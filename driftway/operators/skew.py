"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1_000  # a key is hot if it has at least one in so many rows; there are at most as many hot keys
HOT_ROWS = 10_000  # and fewer rows than this fit any task
SALTS = 64


def hot_keys(counts: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """Keys of ``counts`` (one row each) with at least HOT_ROWS rows and one in HOT_SHARE of ``total``: at most HOT_SHARE keys."""
    return counts.where((F.col(rows) * HOT_SHARE >= total) & (F.col(rows) >= HOT_ROWS)).select(key)


def any_hot(hot: DataFrame, total: int) -> DataFrame | None:
    """``hot`` (see ``hot_keys``), or None if it is empty, so that joins needn't look for hot keys. Fewer than HOT_ROWS rows in ``total`` have none."""
    return None if total < HOT_ROWS or hot.isEmpty() else hot


def spread_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame | None, spread_by: str) -> DataFrame:
    """Inner join with ``right``, which has one row for each ``key``.

    Rows of ``left`` with a key in ``hot`` (see ``hot_keys``) are dealt over SALTS tasks by ``spread_by``, and the
    one row of ``right`` goes to each of them. The list of hot keys is short by definition, so it is broadcast.
    Without hot keys (None) this is a plain join.
    """
    if hot is None:
        return left.join(right, key)
    hot = F.broadcast(hot.select(key, F.lit(SALTS).alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1))
    left = left.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int")).drop("_salts")
    right = right.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return left.join(right, [key, "_salt"]).drop("_salt")
