"""Exact copies found by a tree merge of sorted digest runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.rows import ascii_lower, content_print, keep_rows
from driftway.session import materialize

FAN_IN = 64  # runs merged into one in each round


def write_runs(digests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write each partition as one run sorted by its keys. ``run`` names the run, ``row`` the row."""
    runs = digests.withColumns({"run": F.spark_partition_id().cast("long"), "row": F.monotonically_increasing_id()})
    return materialize(runs.sortWithinPartitions(*keys), "digest-runs")


def merge_runs(runs: DataFrame, keys: Sequence[str], order: Sequence[str], fan_in: int = FAN_IN) -> DataFrame:
    """Give each row its group's first row (``best``, a struct of ``order`` and ``row``) and size (``copies``).

    Each run is reduced to one entry a key. Then ``fan_in`` neighbouring runs merge in each round, keeping the
    smallest entry and the sum of the sizes, until one run is left. A run is dealt over tasks by its keys, so no
    task holds a whole run. Rows learn the result through their own run's entry: a key that fills a third of the
    table is one entry a run in every exchange, and its rows are dealt by run.
    """
    best = F.min(F.struct(*order, "row")).alias("best")
    leaves = runs.groupBy("run", *keys).agg(best, F.count("*").alias("copies"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    merged = leaves
    while left > 1:
        merged = merged.withColumn("run", F.expr(f"run div {fan_in}")).groupBy("run", *keys).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        left = -(-left // fan_in)
    entries = leaves.select("run", *keys).join(merged.drop("run"), list(keys))
    return runs.join(entries, ["run", *keys])


def copy_groups(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Texts are equal when they are identical after lower-casing A-Z, verified by SHA-256 and length. ``keep`` says
    whether the row with the ``smallest`` or the ``largest`` identifier stays. Null text counts as empty; a null
    identifier stays only if its group has no other. Of rows repeated under the chosen identifier one stays. An
    empty table gives an empty result; columns other than these two are not read.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``print`` (of the text as it is).
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    ident = F.col(id_col).cast("long")
    digests = docs.select(
        ident.alias("doc_id"), content_print(F.col(text_col)).alias("print"),
        F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
        ident.isNull().alias("unnamed"), (ident if keep == "smallest" else F.bitwise_not(ident)).alias("rank"))
    keys = ["text_sha256", "n_bytes"]
    found = merge_runs(write_runs(digests, keys), keys, ["unnamed", "rank", "doc_id"])
    return found.select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "print")


def drop_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts (see ``copy_groups``)."""
    groups = copy_groups(docs, keep, id_col, text_col)
    return keep_rows(docs, groups.select(F.col("doc_id").alias("id"), "print", F.col("kept").alias("stays")), id_col, text_col)
