"""Who is behind the rows: activity per address and clusters of linked addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.functions.payload import is_unreadable_int, json_variant_fields, trim_space, variant_string, with_parsed
from driftway.operators.routing import field_value, route_flags
from driftway.specs import EntitySpec


def normalise_address(c: Column) -> Column:
    """Trimmed, lower-cased address; blank gives NULL."""
    return F.nullif(F.lower(trim_space(c)), F.lit(""))


def identity_activity(staging: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Rows per normalised identity address in each entity table, in one scan of staging.

    Each row contributes one (address, entity) pair per table that loads it;
    the counts are partially aggregated before the shuffle, so an address
    that dominates the data is collapsed map-side.
    """
    flagged = route_flags(staging, specs, is_bad=is_unreadable_int)
    pairs = []
    for s in specs:
        ident = s.identity_field
        loaded = F.col(f"take_{s.entity}") & ~F.col(f"bad_{s.entity}")
        pairs.append(F.when(loaded, F.struct(
            normalise_address(field_value(s, ident)).alias("email"), F.lit(s.entity).alias("entity"))))
    exploded = flagged.select(F.explode(F.array_compact(F.array(*pairs))).alias("p")).select("p.email", "p.entity")
    counts = [F.count_if(F.col("entity") == s.entity).cast("bigint").alias(s.entity) for s in specs]
    return exploded.where(F.col("email").isNotNull()).groupBy("email").agg(*counts)


ADDRESS_KEYS = ("email", "email_address", "user", "customer_email", "customer")


def identity_clusters(staging: DataFrame, keys: Sequence[str] = ADDRESS_KEYS) -> DataFrame:
    """Addresses that refer to one person, linked transitively through payloads holding two of them.

    Addresses are the string values of ``keys``, trimmed and lower-cased.

    Each payload links its addresses to the smallest of them (a star, not all
    pairs); components of these links are the clusters. One row per address:
    email, cluster (smallest address of the component) and size.
    """
    from driftway.operators.graph import connected_components, with_component_sizes
    from driftway.operators.profiling import profiled_payloads

    rows = with_parsed(profiled_payloads(staging), _s=json_variant_fields(F.col("raw_payload"), keys))
    values = [normalise_address(variant_string(F.col("_s").getField(k))) for k in keys]
    addrs = F.array_distinct(F.array_compact(F.array(*values)))
    per_payload = rows.select(addrs.alias("a")).where(F.size("a") > 0)
    hub = F.array_min("a")
    edges = per_payload.where(F.size("a") > 1).select(hub.alias("src"), F.explode("a").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()
    vertices = per_payload.select(F.explode("a").alias("v")).distinct()
    labels = with_component_sizes(connected_components(vertices, edges))
    return labels.select(F.col("v").alias("email"), F.col("component").alias("cluster"), F.col("size").cast("bigint"))
