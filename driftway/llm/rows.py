"""Rows told apart by identifier and content, hot keys spread over tasks, and small sides broadcast once counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.session import materialize

BROADCAST_ROWS = 500_000  # slim rows (a few numbers each) that may be broadcast, some 30 MB in memory
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that at full speed where the text holds nothing but ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def content_print(text: Column) -> Column:
    """A number that tells rows with one identifier but different texts apart."""
    return F.xxhash64(text)


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in (0, 1) that depends only on the seed and the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / float(1 << 53)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is set aside for testing: a fifth of all identifiers."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def small_side(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, and marked for broadcast only if it has at most BROADCAST_ROWS rows."""
    df = materialize(df, label)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def texts_of(docs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts of ``rows``, with their other columns. Where these are few, no other text moves.

    ``sets`` says which document (``doc_id`` and ``print``) a ``row`` is.
    """
    rows = small_side(sets.select("row", F.col("doc_id").alias("id"), "print").join(rows, "row"), "wanted")
    on = docs["doc_id"].eqNullSafe(rows["id"]) & docs["print"].eqNullSafe(rows["print"])
    return materialize(docs.join(rows, on).select(*(rows[c] for c in rows.columns if c not in ("id", "print")), "text").dropDuplicates(["row"]), "texts")


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all their columns unchanged.

    ``decisions`` has one row (``id``, ``print``, ``stays``) for each row of ``docs``, ``print`` being
    ``content_print`` of its text. Rows repeated under one identifier with one text leave one row if any stays.
    """
    verdicts = decisions.groupBy("id", "print").agg(F.max("stays").alias("stays"), F.count("*").alias("rows"))
    changed = materialize(verdicts.where("not stays or rows > 1"), "changed")
    if changed.count() <= BROADCAST_ROWS:
        changed = F.broadcast(changed)

    def listed(side: DataFrame, how: str) -> DataFrame:
        on = docs[id_col].eqNullSafe(side["id"]) & content_print(docs[text_col]).eqNullSafe(side["print"])
        return docs.join(side, on, how)

    kept = listed(changed, "left_anti")
    repeated = changed.where("stays")
    return kept if repeated.isEmpty() else kept.unionByName(listed(repeated, "left_semi").dropDuplicates([id_col, text_col]))
