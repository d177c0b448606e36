"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.llm.rows import WORD, content_print, small_side, uniform
from driftway.session import materialize

BINS = 10_000  # bins of the order, per source, in which sizes are summed before the exact cut


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Target words of each source (one row each).

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times all words. A target
    stops at ``cap`` times its source's words, and what is cut goes to the others by weight: the scale ``c`` in
    ``min(cap * words, c * weight)`` is found from running sums over the sources sorted by where they stop.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    table = table.withColumn("stop", cap * F.col("source_size") / F.col("weight"))
    by_stop = Window.orderBy("stop", F.asc_nulls_last("source"))
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(cap * F.sum("source_size").over(before), F.lit(0.0))
    scale = left / F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("scale", scale)
    scale = F.coalesce(F.max(F.when(F.col("scale") <= F.col("stop"), F.col("scale"))).over(whole), F.max("stop").over(whole))
    return table.select("source", "source_size", F.least(cap * F.col("source_size"), F.col("weight") * scale).alias("target"))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.alias("size"), content_print(F.col(text_col)).alias("print"), *more)


def _with_chances(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each row's certain copies (``sure``) and its place in its source's order for one more (``rank`` and ``bin``, null without a chance)."""
    # Copies due: the source's rate, moved up for short and down for long texts within the room that the rate leaves.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = rate - F.floor(rate)
    shift = 2 / (1 + F.ln(1 + F.col("size")) / F.ln(F.lit(500.0))) - 1
    chance = chance + F.least(chance, 1 - chance) * 0.5 * shift
    due = sizes.alias("s").join(sources.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", *(f"t.{c}" for c in sources.columns if c != "source"), F.floor(rate).alias("sure"), chance.alias("chance"))
    random = uniform(seed, "doc_id", "print")
    rank = random / (1 - random) * (1 - F.col("chance")) / F.col("chance")
    due = due.withColumn("rank", F.when(F.col("chance") > 0, rank / (1 + rank)))
    return due.withColumn("bin", F.when(F.col("chance") > 0, F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1))).cast("int"))


def _with_cuts(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with each source's cut: the bin in which its order ends, and the last row (``last``) of it that gets one more copy."""
    due = _with_chances(sizes, targets, seed)
    bins = due.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first(F.col("target") - F.col("sure") * F.col("source_size")).alias("due_words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    cuts = bins.withColumn("room", F.col("due_words") - (upto - F.col("words"))).where("room >= 0")
    cuts = small_side(cuts.groupBy("source").agg(F.max("bin").alias("cut"), F.min("room").alias("room")), "cuts")

    inside = due.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("bin") == F.col("cut"))).select("d.*", "room")
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "print")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    taken = inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("room"))
    lasts = taken.groupBy("source").agg(F.max(F.struct("rank", "doc_id", "print")).alias("last"))
    cuts = cuts.alias("c").join(lasts.alias("l"), F.col("c.source").eqNullSafe(F.col("l.source")), "left").select("c.source", "cut", "last")
    return small_side(targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left").select("t.*", "cut", "last"), "source-cuts")


def _with_copies(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Decide each row on its own, from its source's cut."""
    due = _with_chances(sizes, sources, seed)
    more = (F.col("bin") < F.col("cut")) | (F.col("bin") == F.col("cut")) & (F.struct("rank", "doc_id", "print") <= F.col("last"))
    return due.withColumn("copies", (F.col("sure") + F.coalesce(more, F.lit(False)).cast("long")).cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document the mix takes, so that each source comes to its target words.

    A document is due ``target / source size`` copies, shifted by its length so that long texts are repeated
    less. Whole copies are certain. What is left is its chance of one more copy, and documents are ranked by their
    random odds over the odds of that chance: the first ones get it until the source's words come nearest to the
    target. The cut is found in ``BINS`` bins of the order, then exactly inside one bin, so no task sorts a source.

    Returns a row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` and ``print``. Null text has no words and is due copies like any other; a null source is a
    source of its own; repeated rows are separate documents that share their chance. An empty table gives an empty
    one. Reruns give the same mix.
    """
    sizes = materialize(_sized(docs, id_col, text_col, source_col), "sizes")
    sources = _with_cuts(sizes, small_side(source_targets(sizes, weights, share, cap), "targets"), seed)
    return _with_copies(sizes, sources, seed).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "print")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2, seed: int = 7,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the mix takes (see ``mix_sources``), each once, with ``copies`` (replacing a column of that name): how often to read it.

    Only the cut of each source is shared; every document is decided where it is read.
    """
    sizes = materialize(_sized(docs, id_col, text_col, source_col), "sizes")
    sources = _with_cuts(sizes, small_side(source_targets(sizes, weights, share, cap), "targets"), seed)
    whole = F.struct(*(docs[c] for c in docs.columns if c != "copies")).alias("whole")
    return _with_copies(_sized(docs, id_col, text_col, source_col, whole), sources, seed).where("copies > 0").select("whole.*", "copies")
