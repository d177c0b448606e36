"""Counts that describe tables and cycles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.functions.payload import is_unreadable_int
from driftway.operators.lifecycle import latest_outcomes
from driftway.operators.routing import (
    entity_bad_cast,
    entity_filter,
    entity_projection,
    route_flags,
    with_payload_fields,
)
from driftway.specs import EntitySpec


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table, ordered by name; empty tables keep their row."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def backfill_needed(census: DataFrame) -> DataFrame:
    """Whether a cycle must backfill, from a table census."""
    agg = census.agg(F.count(F.lit(1)).alias("tables"), F.sum("rows").alias("total_rows"))
    return agg.select(
        F.col("tables").cast("int").alias("tables"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.when(F.col("tables") == 0, F.lit("NO_PROD_TABLES"))
        .when(F.coalesce(F.col("total_rows"), F.lit(0)) == 0, F.lit("PROD_TABLES_EMPTY"))
        .otherwise(F.lit("PROD_HAS_DATA"))
        .alias("verdict"),
    )


def classification_report(outcomes: DataFrame) -> DataFrame:
    """Per cycle: settled ids by status and reason, plus one total row per cycle."""
    latest = latest_outcomes(outcomes)
    detail = latest.groupBy("cycle_id", "status", "reason").agg(F.count(F.lit(1)).alias("rows"))
    totals = detail.groupBy("cycle_id").agg(F.sum("rows").alias("rows")).select(
        "cycle_id", F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"), "rows"
    )
    return detail.unionByName(totals)


def load_report(staging: DataFrame, specs: Sequence[EntitySpec], prod: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity, for the cycle in flight: rows backfilled from prod, loaded, and failing a cast."""
    flagged = route_flags(staging.where(F.col("status") == "processing"), specs, is_bad=is_unreadable_int)
    aggs = []
    for s in specs:
        take, bad = F.col(f"take_{s.entity}"), F.col(f"bad_{s.entity}")
        aggs += [F.count_if(take & ~bad).alias(f"loaded_{s.entity}"), F.count_if(take & bad).alias(f"errors_{s.entity}")]
    counts = flagged.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s.entity).alias("entity"), F.col(f"loaded_{s.entity}").alias("loaded"),
                 F.col(f"errors_{s.entity}").alias("errors"))
        for s in specs
    ])
    per_entity = counts.select(F.inline(rows))
    backfilled = None
    for s in specs:
        b = prod[s.entity].agg(F.count(F.lit(1)).alias("backfilled")).select(F.lit(s.entity).alias("entity"), "backfilled")
        backfilled = b if backfilled is None else backfilled.unionByName(b)
    return per_entity.join(backfilled, "entity").select(
        "entity", F.col("backfilled").cast("bigint"), F.col("loaded").cast("bigint"), F.col("errors").cast("bigint")
    )


def data_dictionary(staging: DataFrame, specs: Sequence[EntitySpec]) -> DataFrame:
    """Each column of each entity table with its spec and observed row and NULL counts.

    All tables are built and measured in a single scan of staging: one
    projection computes, per row, whether each table keeps it and which of
    its columns are NULL; one aggregate sums those flags.
    """
    statuses = sorted({st for s in specs for st in s.statuses})
    df = with_payload_fields(staging.where(F.col("status").isin(*statuses)), specs)
    flags, aggs, entries = [], [], []
    for i, s in enumerate(specs):
        kept = entity_filter(s) & ~entity_bad_cast(s, is_unreadable_int)
        flags.append(kept.alias(f"k{i}"))
        aggs.append(F.count_if(F.col(f"k{i}")).alias(f"r{i}"))
        for j, (f, value) in enumerate(zip(s.fields, entity_projection(s))):
            flags.append((kept & value.isNull()).alias(f"z{i}_{j}"))
            aggs.append(F.count_if(F.col(f"z{i}_{j}")).alias(f"n{i}_{j}"))
            entries.append(F.struct(
                F.lit(s.rule_id).alias("rule_id"), F.lit(j + 1).alias("position"), F.lit(f.name).alias("column_name"),
                F.lit(f.data_type).alias("data_type"),
                F.array(*[F.lit(k) for k in f.source_keys]).cast("array<string>").alias("source_keys"),
                F.col(f"r{i}").cast("bigint").alias("rows"), F.col(f"n{i}_{j}").cast("bigint").alias("nulls"),
            ))
    return df.select(*flags).agg(*aggs).select(F.inline(F.array(*entries)))
