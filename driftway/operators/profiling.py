"""Profiling staged payloads: which keys arrive, with which value types and values.

Each job explodes the top-level fields of every profiled payload (a JSON
object without ``_raw``) into (stem, key, text, kind) rows and aggregates them
with partial aggregation, so only schema-sized results are shuffled and only
schema-sized results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.functions.names import column_base_name, is_time_like, object_stem
from driftway.functions.payload import (
    is_profiled,
    json_variant_fields,
    last_values,
    payload_fields,
    trim_space,
    variant_string,
    with_parsed,
)
from driftway.session import materialize

KINDS = ("string", "integer", "decimal", "boolean", "null", "array", "object")
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _value_kind(text: Column, variant_type: Column) -> Column:
    """JSON type of a field: integer means a number without fraction or exponent."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(variant_type == F.lit("STRING"), F.lit("string"))
        .when(variant_type == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .when(variant_type.startswith("OBJECT"), F.lit("object"))
        .when(text.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .when(variant_type.isNull(), F.lit("string"))
        .otherwise(F.lit("decimal"))
    )


def profiled_payloads(staging: DataFrame) -> DataFrame:
    """Staged rows whose payload is a JSON object without ``_raw``, with the parsed fields and stem."""
    df = with_parsed(staging, _f=payload_fields("raw_payload"))
    return df.where(is_profiled(F.col("_f"))).withColumn("stem", object_stem(F.col("object_name")))


def key_values(staging: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (staged row, top-level key): id, stem, key, text and JSON kind, plus ``carry`` columns."""
    df = with_parsed(profiled_payloads(staging), _v=last_values(F.from_json(F.col("raw_payload"), "map<string,variant>")))
    exploded = df.select("id", "stem", *carry, "_v", F.explode("_f").alias("key", "text"))
    vtype = F.schema_of_variant(F.try_element_at(F.col("_v"), F.col("key")))
    return exploded.select("id", "stem", *carry, "key", "text", _value_kind(F.col("text"), vtype).alias("kind"))


def profile_keys(staging: DataFrame) -> DataFrame:
    """Per (stem, key): payloads holding the key and counts by JSON value type."""
    kv = key_values(staging)
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS]
    return kv.groupBy("stem", "key").agg(F.count(F.lit(1)).alias("rows"), *counts)


def type_counts(kv: DataFrame, by: list[str]) -> DataFrame:
    as_long = F.when(F.col("kind") == "integer", F.col("text").try_cast("long"))
    int32 = (F.col("kind") == "integer") & as_long.between(INT32_MIN, INT32_MAX)
    return kv.groupBy(*by).agg(
        F.count_if(F.col("kind") != "null").alias("nonnull"),
        F.count_if(F.col("kind") == "integer").alias("integers"),
        F.count_if(int32).alias("int32"),
        F.count_if((F.col("kind") == "integer") & as_long.isNull()).alias("oversized"),
        F.count_if(F.col("kind").isin("array", "object")).alias("nested"),
    )


def inferred_type(key: Column) -> Column:
    """Column type from the counts of ``type_counts``; time-like keys stay text."""
    nonnull, integers, int32, nested = (F.col(c) for c in ("nonnull", "integers", "int32", "nested"))
    return (
        F.when(is_time_like(key), F.lit("string"))
        .when(nonnull == 0, F.lit("string"))
        .when((integers == nonnull) & (int32 == nonnull), F.lit("int"))
        .when(integers == nonnull, F.lit("bigint"))
        .when(nested == nonnull, F.lit("json"))
        .otherwise(F.lit("string"))
    )


def infer_types(staging: DataFrame, by_stem: bool = True) -> DataFrame:
    """Inferred column type per (stem, key), or per key when ``by_stem`` is false."""
    by = ["stem", "key"] if by_stem else ["key"]
    counts = type_counts(key_values(staging), by)
    return counts.select(*by, inferred_type(F.col("key")).alias("data_type"))


def sampled_infer_types(staging: DataFrame, per_stem: int = 50) -> DataFrame:
    """Types inferred from the first ``per_stem`` pending payloads of each stem, by id.

    The schema design step looks at a sample; this reproduces it per stem, as
    a windowed top-k, so no stem's sample depends on another's size.
    """
    pending = staging.where(F.col("status") == "pending")
    sampled = profiled_payloads(pending).select("id", "stem")
    rank = F.row_number().over(Window.partitionBy("stem").orderBy("id"))
    chosen = sampled.withColumn("_r", rank).where(F.col("_r") <= per_stem).select("id")
    kv = key_values(pending.join(chosen, "id", "left_semi"))
    counts = type_counts(kv, ["stem", "key"])
    full = type_counts(key_values(pending), ["stem", "key"]).select(
        "stem", "key", inferred_type(F.col("key")).alias("full_type")
    )
    return counts.select("stem", "key", inferred_type(F.col("key")).alias("data_type"), F.col("nonnull").alias("sampled")).join(
        full, ["stem", "key"], "left"
    ).withColumn("agrees", F.col("data_type") == F.col("full_type"))


def name_columns(staging: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A legal, unique column name for every distinct top-level key (within each ``by`` group)."""
    # Written once, so that payloads are parsed once and names are made for distinct keys only.
    keys = materialize(profiled_payloads(staging).select(*by, F.explode(F.map_keys("_f")).alias("key")).distinct(), "keys")
    based = keys.withColumn("base", column_base_name(F.col("key")))
    # Numbers that other keys' own names already give to a base, such as 2 in ``email_2``, are passed over.
    own = based.select(*by, F.regexp_extract("base", r"^(.+)_([1-9][0-9]{0,8})$", 1).alias("base"),
                       F.regexp_extract("base", r"^(.+)_([1-9][0-9]{0,8})$", 2).try_cast("int").alias("_own"))
    own = own.where("_own is not null").groupBy(*by, "base").agg(F.collect_set("_own").alias("_own"))
    n = F.row_number().over(Window.partitionBy(*by, "base").orderBy("key"))
    numbered = based.withColumn("_n", n).join(own, [*by, "base"], "left")
    free = F.array_except(F.sequence(F.lit(2), F.col("_n") + F.size("_own")), F.col("_own"))
    numbered = numbered.withColumn("_n", F.when((F.col("_n") > 1) & F.col("_own").isNotNull(), F.element_at(free, F.col("_n") - 1)).otherwise(F.col("_n")))
    return numbered.select(
        *by, "key",
        F.when(F.col("_n") == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("_"), F.col("_n"))).alias(
            "column_name"
        ),
    )


def approx_distinct_values(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per key: payloads with a non-null value, and an estimate of distinct value texts (HyperLogLog++)."""
    df = profiled_payloads(staging).select(F.explode("_f").alias("key", "text"))
    return df.groupBy("key").agg(
        F.count("text").alias("rows"), F.approx_count_distinct("text", rsd).alias("distinct_values")
    )


def payload_size_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stem: payload count and approximate p50, p90, p99 of payload length, and the exact max."""
    df = staging.where(F.col("raw_payload").isNotNull()).select(
        object_stem(F.col("object_name")).alias("stem"), F.length("raw_payload").alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("stem").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("size").alias("max")).select(
        "stem", "rows",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"), F.col("max").cast("bigint").alias("max"),
    )


IDENTITY_KEYS = ("customer_email", "email_address", "email", "user")


def top_identities(staging: DataFrame, n: int = 20, keys: tuple[str, ...] = IDENTITY_KEYS) -> DataFrame:
    """The ``n`` most frequent identity addresses with exact counts.

    The identity is the first key whose value is a string that is not blank
    after trimming, lower-cased.

    The count per address is partially aggregated before the shuffle, so a
    dominant address costs one row per partition; the top ``n`` are then
    taken without a global sort.
    """
    rows = with_parsed(profiled_payloads(staging), _s=json_variant_fields(F.col("raw_payload"), keys))
    candidates = [F.nullif(F.lower(trim_space(variant_string(F.col("_s").getField(k)))), F.lit("")) for k in keys]
    ids = rows.select(F.coalesce(*candidates).alias("email")).where(F.col("email").isNotNull())
    counts = ids.groupBy("email").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("email")).limit(n)


def key_groups(staging: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Keys that travel together: components of keys whose payload sets have Jaccard >= threshold.

    Payloads are first reduced to their distinct key sets with counts, so the
    co-occurrence counts are computed per key set, not per payload, and a key
    set shared by a third of all rows is a single row.
    """
    from driftway.operators.graph import connected_components, with_component_sizes

    sets = profiled_payloads(staging).select(F.array_sort(F.map_keys("_f")).alias("ks"))
    counted = sets.groupBy("ks").agg(F.count(F.lit(1)).alias("n")).withColumn("set_id", F.xxhash64("ks"))
    members = counted.select("set_id", "n", F.explode("ks").alias("key"))
    totals = members.groupBy("key").agg(F.sum("n").alias("total"))
    a, b = members.alias("a"), members.alias("b")
    both = a.join(b, (F.col("a.set_id") == F.col("b.set_id")) & (F.col("a.key") < F.col("b.key"))).groupBy(
        F.col("a.key").alias("ka"), F.col("b.key").alias("kb")
    ).agg(F.sum("a.n").alias("inter"))
    ta, tb = totals.alias("ta"), totals.alias("tb")
    scored = both.join(ta, F.col("ka") == F.col("ta.key")).join(tb, F.col("kb") == F.col("tb.key")).select(
        "ka", "kb", "inter", (F.col("ta.total") + F.col("tb.total") - F.col("inter")).alias("union")
    )
    # Compare |A∩B| / |A∪B| with the threshold in integers, free of rounding.
    scale = 1_000_000
    linked = F.col("inter") * F.lit(scale) >= F.col("union") * F.lit(round(threshold * scale))
    edges = scored.where(linked).select(F.col("ka").alias("src"), F.col("kb").alias("dst"))
    labels = with_component_sizes(connected_components(totals.select(F.col("key").alias("v")), edges))
    return labels.select(F.col("v").alias("key"), F.col("component").alias("group_key"), F.col("size").cast("bigint").alias("keys"))


def drift_by_day(staging: DataFrame, known_keys: Sequence[str]) -> DataFrame:
    """Per arrival day and stem: profiled rows, rows carrying a key outside ``known_keys``, and that share.

    Shows when new keys start arriving and from which kind of object, so a
    schema evolution can be planned before the keys reach most rows. One scan,
    one partially aggregated ``groupBy``.
    """
    known = F.array(*[F.lit(k) for k in sorted(set(known_keys))])
    p = profiled_payloads(staging).select(
        F.to_date(F.col("received_at").cast("timestamp")).alias("day"), "stem",
        (F.size(F.array_except(F.map_keys("_f"), known)) > 0).alias("drifted"),
    )
    return p.groupBy("day", "stem").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("drifted").alias("drifted_rows")
    ).withColumn("drift_share", F.col("drifted_rows") / F.col("rows"))
