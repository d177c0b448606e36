"""Whole-table jobs: rebuilding model tables, evolving and backfilling, and publishing."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.functions.payload import is_unreadable_int
from driftway.operators.evolution import conform_table, evolve_schema
from driftway.operators.routing import (
    entity_bad_cast,
    entity_filter,
    entity_projection,
    entity_rows,
    with_payload_fields,
)
from driftway.plans.storage import overwrite, path_exists
from driftway.specs import EntitySpec, FieldSpec


def rebuild_tables(staging: DataFrame, specs: Sequence[EntitySpec], root: str) -> DataFrame:
    """Overwrite one table per spec under ``root`` and quarantine rows with bad casts.

    The payload is parsed once: the parsed rows are persisted and reused by
    every table write. Returns entity and rows written.
    """
    spark = staging.sparkSession
    statuses = sorted({st for s in specs for st in s.statuses})
    parsed = with_payload_fields(
        staging.where(F.col("status").isin(*statuses)).select("id", "object_name", "status", "raw_payload"), specs
    )
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        quarantine = None
        for spec in specs:
            keep = entity_filter(spec)
            table = overwrite(
                parsed.where(keep & ~entity_bad_cast(spec, is_unreadable_int)).select(*entity_projection(spec)), f"{root}/{spec.entity}"
            )
            bad = parsed.where(keep & entity_bad_cast(spec, is_unreadable_int)).select(
                F.lit(spec.entity).alias("entity"), "id", "object_name", F.lit("bad_cast").alias("reason")
            )
            quarantine = bad if quarantine is None else quarantine.unionByName(bad)
            counts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.entity).alias("entity"), "rows"))
        overwrite(quarantine, f"{root}/_quarantine")
    finally:
        parsed.unpersist()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("entity", F.col("rows").cast("bigint"))


def append_entity(staging: DataFrame, spec: EntitySpec, target: str) -> DataFrame:
    """``INSERT … SELECT`` of a spec's rows into the table at ``target``, keyed on ``source_id``."""
    from driftway.plans.storage import append_absent

    return append_absent(entity_rows(staging, spec), target, ("source_id",))


def evolved_spec(base: EntitySpec, schema_rows: list, key_of: Mapping[str, str]) -> EntitySpec:
    """A spec covering an evolved schema: the base spec's columns keep source and type, new keys map to themselves."""
    by_name = {f.name: f for f in base.fields}
    fields = []
    for r in schema_rows:
        name, dtype = r["column_name"], r["data_type"]
        old = by_name.get(name)
        if old is not None:
            fields.append(old)
        else:
            fields.append(FieldSpec(name, (key_of.get(name, name),), dtype))
    return EntitySpec(base.rule_id + ".evolved", base.rule_set, base.entity, base.any_keys, base.identity_keys,
                      base.require_identity, base.blank_mode, base.statuses, tuple(fields))


def evolve_and_backfill(staging: DataFrame, prod: Mapping[str, DataFrame], specs: Sequence[EntitySpec],
                        root: str) -> DataFrame:
    """Per entity: evolve the schema from the claimed rows, then rebuild the table with old and new rows.

    Claimed rows are staged rows with stored status 'processing'. They are
    routed once and written as one batch; a single profile of that batch
    gives every entity's keys, names and types. Only the evolved schemas,
    schema-sized, reach the driver.

    A single odd value doesn't change a declared column's type: its row is set
    aside in ``<root>/_quarantine/<entity>`` and counted as ``rejected``. New
    columns whose integers exceed 64 bits become text.
    """
    from driftway.operators.evolution import key_columns
    from driftway.operators.routing import route_flags
    from driftway.session import materialize, materialized_path, remove_materialized

    claimed = staging.where(F.col("status") == "processing")
    flagged = route_flags(claimed, specs, with_status=False)
    taken = F.array_compact(F.array(*[F.when(F.col(f"take_{s.entity}"), F.lit(s.entity)) for s in specs]))
    spark = staging.sparkSession
    batch_path, keys_path = materialized_path(spark, "claimed"), materialized_path(spark, "keys")
    batch = materialize(flagged.select("id", "object_name", "status", "raw_payload", taken.alias("entities")),
                        path=batch_path)
    tagged = batch.select("*", F.explode("entities").alias("entity"))
    keys = key_columns(tagged, by=("entity",))
    keys = keys.withColumn("inferred", F.when((F.col("inferred") == "bigint") & (F.col("oversized") > 0), "string").otherwise(F.col("inferred")))
    keys = materialize(keys, path=keys_path)
    key_of = {
        (r["entity"], r["column_name"]): r["key"]
        for r in keys.select("entity", "column_name", "key").collect()
    }
    summaries = []
    for spec in specs:
        schema = evolve_schema(prod[spec.entity], keys=keys.where(F.col("entity") == spec.entity).drop("entity"))
        schema_rows = schema.orderBy("position").collect()
        names = {c: k for (e, c), k in key_of.items() if e == spec.entity}
        covered = {k for f in spec.fields for k in f.source_keys}
        schema_rows = [r for r in schema_rows if r["origin"] == "prod" or names.get(r["column_name"]) not in covered]
        new_spec = evolved_spec(spec, schema_rows, names)
        old = conform_table(prod[spec.entity], new_spec)
        rows = batch.where(F.array_contains("entities", spec.entity)).withColumn("status", F.lit(spec.statuses[0]))
        table = overwrite(old.unionByName(entity_rows(rows, new_spec)), f"{root}/{spec.entity}")
        bad = with_payload_fields(rows).where(entity_filter(new_spec) & entity_bad_cast(new_spec, is_unreadable_int))
        bad = overwrite(bad.select("id", "object_name", F.lit("bad_cast").alias("reason")), f"{root}/_quarantine/{spec.entity}")
        n_new = sum(1 for r in schema_rows if r["origin"] == "new")
        counts = table.agg(F.count(F.lit(1)).alias("rows")).join(bad.agg(F.count(F.lit(1)).alias("rejected")))
        summaries.append(counts.select(
            F.lit(spec.entity).alias("entity"), F.lit(len(schema_rows)).alias("columns"),
            F.lit(n_new).alias("new_columns"), F.lit(json.dumps([r["column_name"] for r in schema_rows])).alias("schema"),
            "rows", "rejected",
        ))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    # The summaries read only the rebuilt tables; the scratch folders of this call can go.
    out = materialize(out, "summary")
    for path in (batch_path, keys_path):
        remove_materialized(spark, path)
    return out


def write_manifest(spark: SparkSession, path: str, tables: Mapping[str, str], version: str) -> DataFrame:
    """Append a published version of the table set to the manifest log."""
    rows = [(version, entity, location) for entity, location in sorted(tables.items())]
    df = spark.createDataFrame(rows, "version string, entity string, location string").withColumn(
        "published_at", F.current_timestamp()
    )
    df.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def current_tables(spark: SparkSession, manifest: str) -> dict[str, str]:
    """Entity → location of the latest published version (a small, fixed-size lookup)."""
    if not path_exists(spark, manifest):
        return {}
    latest = spark.read.parquet(manifest).groupBy("entity").agg(
        F.max_by("location", "published_at").alias("location")
    )
    return {r["entity"]: r["location"] for r in latest.collect()}


def promote(spark: SparkSession, candidates: Mapping[str, DataFrame], previous: Mapping[str, str], root: str,
            version: str, drop_missing: bool = False) -> DataFrame:
    """Publish candidate tables as the live set; tables without a candidate are carried forward.

    All candidates are written before anything is published; previous
    versions stay where they are and remain readable. Publication appends one
    manifest version, repoints the session's ``prod_<entity>`` views and drops
    its ``candidate_<entity>`` views, which would show the tables before publication.
    Returns entity, source ('candidate' or 'carried') and rows published.
    """
    if not candidates:
        return spark.createDataFrame([], "entity string, source string, rows bigint")
    written = {e: f"{root}/tables/{e}/version={version}" for e in candidates}
    for entity, df in candidates.items():
        overwrite(df, written[entity])
    published = dict(written)
    if not drop_missing:
        for entity, location in previous.items():
            published.setdefault(entity, location)
    write_manifest(spark, f"{root}/manifest", published, version)
    parts = []
    for entity, location in sorted(published.items()):
        table = spark.read.parquet(location)
        table.createOrReplaceTempView(f"prod_{entity}")
        spark.catalog.dropTempView(f"candidate_{entity}")
        source = "candidate" if entity in written else "carried"
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(entity).alias("entity"), F.lit(source).alias("source"), F.col("rows").cast("bigint")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
