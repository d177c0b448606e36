"""Finding entities, routing filters and synonym keys without hand-written rules.

All three work on schema-sized profiles: per (stem, key) counts and value
shapes, and per distinct key set counts. Only these profiles are joined and
compared; the payload rows themselves are scanned once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.functions.names import object_stem
from driftway.functions.payload import is_profiled, payload_fields, with_parsed
from driftway.operators.profiling import profiled_payloads
from driftway.session import materialize
from driftway.specs import EntitySpec

# A key is common in a stem when this share of its rows has it.
COMMON_SHARE = 0.5
# A stem joins a known entity when this share of its rows passes the entity's key filter.
MIN_COVERAGE = 0.5
# A key may enter an entity's filter when this share of the rows that have it are the entity's own.
MIN_PURITY = 0.95
# A filter is long enough when it takes this share of the entity's rows.
ENOUGH = 0.999


def stem_key_sets(staging: DataFrame) -> DataFrame:
    """Payloads reduced to stem, key set and count (``n``)."""
    return profiled_payloads(staging).select("stem", F.array_sort(F.map_keys("_f")).alias("keys")).groupBy(
        "stem", "keys"
    ).agg(F.count(F.lit(1)).alias("n"))


def stem_entities(sets: DataFrame, known: Sequence[EntitySpec]) -> DataFrame:
    """The entity of each object stem, from the stems' key sets.

    A stem joins the known entity whose key filter most of its rows pass, ties broken by the overlap of the stem's
    common keys with the entity's keys. Any other stem is an entity of its own, unless its payloads hold no key at
    all: then it forms none. Columns: stem, rows, entity, matched ('known', 'new' or 'none'), coverage (share of rows
    that pass the best known filter).
    """
    per_rule = [
        F.sum(F.when(F.arrays_overlap("keys", F.array(*[F.lit(k) for k in s.any_keys])), F.col("n")).otherwise(0))
        .alias(f"pass_{i}")
        for i, s in enumerate(known)
    ]
    stems = sets.groupBy("stem").agg(F.sum("n").alias("rows"), F.max(F.size("keys")).alias("keys"), *per_rule)
    stem_keys = sets.select("stem", "n", F.explode("keys").alias("key")).groupBy("stem", "key").agg(
        F.sum("n").alias("with_key")
    )
    common = stem_keys.join(stems.select("stem", "rows"), "stem").where(
        F.col("with_key") >= F.col("rows") * F.lit(COMMON_SHARE)
    ).groupBy("stem").agg(F.array_sort(F.collect_set("key")).alias("common_keys"))
    none = F.array().cast("array<string>")
    options = F.array(*[
        F.struct(
            (F.col(f"pass_{i}") / F.col("rows")).alias("coverage"),
            F.size(F.array_intersect(F.coalesce("common_keys", none), F.array(*[F.lit(k) for k in s.any_keys]))).alias("overlap"),
            F.lit(s.entity).alias("entity"),
        )
        for i, s in enumerate(known)
    ])
    scored = stems.join(common, "stem", "left").withColumn("best", F.array_max(options))
    matched = (F.col("best.coverage") >= MIN_COVERAGE) & (F.col("best.overlap") > 0)
    return scored.select(
        "stem", F.col("rows").cast("bigint").alias("rows"),
        F.when(matched, F.col("best.entity")).when(F.col("keys") > 0, F.col("stem")).alias("entity"),
        F.when(matched, F.lit("known")).when(F.col("keys") > 0, F.lit("new")).otherwise(F.lit("none")).alias("matched"),
        F.col("best.coverage").alias("coverage"),
    )


def entity_filters(sets: DataFrame) -> DataFrame:
    """A "has any of these keys" filter for each entity, that takes its rows and hardly any others.

    ``sets`` has entity, keys and n. Only keys that mark the entity (see MIN_PURITY) are used. The key that takes most
    rows comes first, then the one that takes most of what is left, until nearly all are taken or no key helps. One
    round settles the next key of all entities, on key sets alone. Columns: entity, filter_keys (in the order chosen),
    recall (share of the entity's rows taken) and precision (share of its own among all rows taken).
    """
    held = sets.select("entity", "n", F.explode("keys").alias("key")).groupBy("entity", "key").agg(F.sum("n").alias("own"))
    pure = held.withColumn("all", F.sum("own").over(Window.partitionBy("key"))).where(F.col("own") >= MIN_PURITY * F.col("all"))
    pure = materialize(pure.select("entity", "key"), "marking-keys")
    size = sets.groupBy("entity").agg(F.sum("n").alias("size"))
    filters = size.select("entity", "size", F.array().cast("array<string>").alias("filter_keys"), F.lit(0).cast("long").alias("taken"))
    filters = materialize(filters, "filters")
    while True:
        open_ = filters.where(F.col("taken") < ENOUGH * F.col("size"))
        left = sets.join(open_, "entity").where(~F.arrays_overlap("keys", "filter_keys")).select("entity", "n", F.explode("keys").alias("key"))
        gains = left.join(pure, ["entity", "key"]).groupBy("entity", "key").agg(F.sum("n").alias("gain"))
        best = gains.groupBy("entity").agg(F.min(F.struct((-F.col("gain")).alias("lost"), "key")).alias("best"))
        best = materialize(best, "next-keys")
        if best.isEmpty():
            break
        filters = materialize(filters.join(best, "entity", "left").select(
            "entity", "size", F.when(F.col("best").isNull(), F.col("filter_keys")).otherwise(F.array_append("filter_keys", F.col("best.key"))).alias("filter_keys"),
            (F.col("taken") - F.coalesce("best.lost", F.lit(0))).alias("taken")), "filters")
    # A key set is met by the filters that name one of its keys, so no pairs of filters and key sets are formed.
    numbered = sets.withColumn("set", F.xxhash64("entity", "keys"))
    takes = numbered.select("set", "n", F.explode("keys").alias("key")).join(filters.select(F.col("entity").alias("by"), F.explode("filter_keys").alias("key")), "key")
    taken = takes.groupBy("by", "set").agg(F.first("n").alias("n")).groupBy("by").agg(F.sum("n").alias("all"))
    return filters.join(taken, F.col("entity") == F.col("by"), "left").select(
        "entity", "filter_keys", (F.col("taken") / F.col("size")).alias("recall"), (F.col("taken") / F.col("all")).alias("precision"))


def discover_entities(staging: DataFrame, known: Sequence[EntitySpec]) -> DataFrame:
    """Group object stems into entities and derive a routing filter for each.

    Staging is scanned once and reduced to key sets; see ``stem_entities`` and ``entity_filters`` for what follows.
    Columns: stem, rows, entity, matched, coverage, filter_keys, recall, precision.
    """
    sets = materialize(stem_key_sets(staging), "key-sets")
    stems = materialize(stem_entities(sets, known), "stems")
    merged = sets.where(F.size("keys") > 0).join(stems.select("stem", "entity"), "stem").groupBy("entity", "keys").agg(F.sum("n").alias("n"))
    return stems.join(entity_filters(materialize(merged, "entity-key-sets")), "entity", "left").select(
        "stem", "rows", "entity", "matched", "coverage", "filter_keys", "recall", "precision")


def with_entity(rows: DataFrame, known: Sequence[EntitySpec], staging: DataFrame | None = None) -> DataFrame:
    """Staged rows with ``entity``: that of their stem, NULL where the payload has no key.

    The stems' entities are found from all of ``staging``, or from ``rows`` themselves.
    """
    sets = stem_key_sets(rows if staging is None else staging)
    stems = materialize(stem_entities(sets, known).select("stem", "entity"), "stems")
    keyed = with_parsed(rows, _f=payload_fields("raw_payload")).withColumns({
        "stem": object_stem(F.col("object_name")), "_keyed": is_profiled(F.col("_f")) & (F.size("_f") > 0)})
    return keyed.join(stems, "stem", "left").withColumn("entity", F.when(F.col("_keyed"), F.col("entity"))).select(*rows.columns, "entity")


def _name_similarity(a: Column, b: Column) -> Column:
    ta, tb = F.split(a, "_"), F.split(b, "_")
    inter = F.size(F.array_intersect(ta, tb))
    union = F.size(F.array_union(ta, tb))
    contains = F.when(F.instr(a, b) > 0, F.lit(1.0)).when(F.instr(b, a) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.greatest(inter / union, contains * F.lit(0.5))


def suggest_aliases(staging: DataFrame, min_score: float = 0.3) -> DataFrame:
    """Pairs of keys within a stem that look like synonyms.

    Synonyms rarely appear together, hold values of the same shape and share
    name tokens. Score = exclusivity × (shape similarity + name similarity)/2,
    where exclusivity is 1 − together / min(rows_a, rows_b). Pairs are formed
    from each stem's distinct key sets, not from rows.
    """
    p = profiled_payloads(staging)
    shapes = p.select("stem", F.explode("_f").alias("key", "text")).groupBy("stem", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(F.col("text").contains("@"), 1.0).otherwise(0.0)).alias("at"),
        F.avg(F.when(F.col("text").rlike(r"^\s*-?[0-9]+\s*$"), 1.0).otherwise(0.0)).alias("num"),
        F.avg(F.when(F.col("text").contains(" "), 1.0).otherwise(0.0)).alias("space"),
        F.avg(F.when(F.col("text").startswith("["), 1.0).otherwise(0.0)).alias("list"),
    )
    sets = p.select("stem", F.array_sort(F.map_keys("_f")).alias("ks")).groupBy("stem", "ks").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("set_id", F.xxhash64("stem", "ks"))
    members = sets.select("stem", "set_id", "n", F.explode("ks").alias("key"))
    a, b = shapes.alias("a"), shapes.alias("b")
    pairs = a.join(b, (F.col("a.stem") == F.col("b.stem")) & (F.col("a.key") < F.col("b.key")))
    ma, mb = members.alias("ma"), members.alias("mb")
    together = ma.join(mb, (F.col("ma.set_id") == F.col("mb.set_id")) & (F.col("ma.key") < F.col("mb.key"))).groupBy(
        F.col("ma.stem").alias("stem"), F.col("ma.key").alias("key_a"), F.col("mb.key").alias("key_b")
    ).agg(F.sum("ma.n").alias("together"))
    shape_sim = F.lit(1.0) - (
        F.abs(F.col("a.at") - F.col("b.at")) + F.abs(F.col("a.num") - F.col("b.num"))
        + F.abs(F.col("a.space") - F.col("b.space")) + F.abs(F.col("a.list") - F.col("b.list"))
    ) / F.lit(4.0)
    scored = pairs.select(
        F.col("a.stem").alias("stem"), F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"),
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"), shape_sim.alias("shape"),
        _name_similarity(F.col("a.key"), F.col("b.key")).alias("name"),
    ).join(together, ["stem", "key_a", "key_b"], "left").fillna(0, ["together"])
    exclusivity = F.lit(1.0) - F.col("together") / F.least("rows_a", "rows_b")
    out = scored.withColumn("score", exclusivity * (F.col("shape") + F.col("name")) / F.lit(2.0))
    rank = F.row_number().over(Window.partitionBy("stem").orderBy(F.col("score").desc(), "key_a", "key_b"))
    return out.where(F.col("score") >= min_score).withColumn("rank", rank).select(
        "stem", "key_a", "key_b", F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint"),
        F.col("together").cast("bigint"), "score", "rank"
    )


STEM_LABELS = {
    "user-signup": "users", "evolve-user": "users",
    "order": "orders", "evolve-order": "orders",
    "feedback": "feedback", "evolve-feedback": "feedback",
}


def stem_label(stem: Column) -> Column:
    """Entity named by an object stem; 'other' for stems of no known entity."""
    label = F.lit("other")
    for s, e in STEM_LABELS.items():
        label = F.when(stem == F.lit(s), F.lit(e)).otherwise(label)
    return label


def payload_tokens(fields: Column) -> Column:
    """Features of a payload from its keys and value shapes (never its object name)."""
    def shape(t: Column) -> Column:
        return (
            F.when(t.isNull(), F.lit("null"))
            .when(t.rlike(r"^\s*-?[0-9]+\s*$"), F.lit("int"))
            .when(t.rlike(r"^-?[0-9]*\.[0-9]+$"), F.lit("dec"))
            .when(t.contains("@"), F.lit("email"))
            .when(t.startswith("["), F.lit("list"))
            .when(t.startswith("{"), F.lit("obj"))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.lit("date"))
            .when(F.length(t) > 40, F.lit("long"))
            .otherwise(F.lit("text"))
        )
    entries = F.map_entries(fields)
    keys = F.transform(entries, lambda e: F.concat(F.lit("k:"), e["key"]))
    shaped = F.transform(entries, lambda e: F.concat(F.lit("t:"), e["key"], F.lit(":"), shape(e["value"])))
    tokens = F.concat(keys, shaped, F.array(F.concat(F.lit("n:"), F.size(fields).cast("string"))))
    # Never NULL: Catalyst may evaluate the feature UDFs before the payload filter.
    return F.coalesce(tokens, F.array().cast("array<string>"))


def classify_entities(staging: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Learn each payload's entity from its keys and values; predict every profiled row.

    Labels come from the object stem; rows whose id is a multiple of
    ``holdout_modulus`` are held out of training. Features are hashed key and
    value-shape tokens; the model is multinomial naive Bayes trained with
    Spark ML in one aggregation pass, so training and scoring run on the
    executors. Columns: id, label, predicted, score.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    from driftway.session import materialize

    # Features are computed once and written: fitting the indexer, fitting the model and scoring all read them.
    data = materialize(profiled_payloads(staging).select(
        "id", stem_label(F.col("stem")).alias("label"), payload_tokens(F.col("_f")).alias("tokens")
    ), "features")
    train = data.where(F.col("id") % holdout_modulus != 0)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=0.1)
    model = Pipeline(stages=[indexer, tf, nb]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(data))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "id", "label", "predicted", F.array_max(vector_to_array("probability")).alias("score")
    )
