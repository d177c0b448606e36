"""Cycles that design their own tables: claim rows, find their entities, extend the schemas, load, settle, publish.

Nothing needs to exist before the first cycle. Each cycle starts from the tables and schemas of the live version (see
``TableVersions``) and publishes the next one. A table's rows lie in one folder per cycle; a version lists the cycles
that belong to it and its columns. Columns are only ever added, so taking over old rows rewrites nothing: read with the
new schema, they are NULL in the columns that they don't have.

A cycle's writes are keyed or replace its own folders, and publishing comes last. Run again after a failure, it does
its work anew; run again once published, it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.operators.discovery import with_entity
from driftway.operators.evolution import key_columns
from driftway.operators.routing import entity_projection, field_text, field_value, with_payload_fields
from driftway.plans.cycle import CycleState
from driftway.plans.storage import append_absent, overwrite
from driftway.plans.versions import TableVersions
from driftway.specs import EntitySpec, FieldSpec, lineage_fields


def _spec(entity: str, fields: Sequence[FieldSpec]) -> EntitySpec:
    return EntitySpec(f"designed.{entity}", "designed", entity, (), (), False, "keep", (), tuple(fields))


def extended_fields(fields: Sequence[FieldSpec], keys: Sequence) -> tuple[list[FieldSpec], list[str]]:
    """A table's columns with one more for each key that none of them reads yet, and the names of the new ones.

    ``keys`` has rows of ``key_columns``. New columns come behind the others, by name; integers beyond 64 bits stay text.
    """
    read, names, new = {k for f in fields for k in f.source_keys}, {f.name for f in fields}, []
    for r in sorted(keys, key=lambda r: (r["column_name"], r["key"])):
        if r["key"] in read:
            continue
        name, n = r["column_name"], 2
        while name in names:
            name, n = f"{r['column_name']}_{n}", n + 1
        names.add(name)
        new.append(FieldSpec(name, (r["key"],), "string" if r["inferred"] == "bigint" and r["oversized"] else r["inferred"]))
    return [*fields, *new], [f.name for f in new]


def _bad_cast(spec: EntitySpec):
    """True when a value doesn't fit its integer column."""
    bad = F.lit(False)
    for f in spec.fields:
        if not f.is_lineage and f.data_type in ("int", "bigint"):
            bad = bad | F.coalesce((field_text(spec, f.source_keys) != "") & field_value(spec, f).isNull(), F.lit(False))
    return bad


class DesignedTables:
    """Tables designed cycle by cycle under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions, self.state = TableVersions(spark, root), CycleState(self.root)

    def _rows(self, entity: str, fields: Sequence[FieldSpec], cycles: Sequence[str]) -> DataFrame:
        """An entity's rows of some cycles; ``rejected`` tells those set aside."""
        spec = _spec(entity, fields)
        if not cycles:
            return self.spark.createDataFrame([], f"{spec.ddl()}, rejected boolean")
        base = self.state.entity(entity)
        reader = self.spark.read.schema(f"{spec.ddl()}, cycle_id string, rejected boolean").option("basePath", base)
        return reader.parquet(*(f"{base}/cycle_id={c}" for c in cycles)).drop("cycle_id")

    def table(self, entity: str, version: int | None = None) -> DataFrame:
        """An entity's table in a version, by default the live one."""
        own = self.versions.read(version or self.versions.live())["tables"][entity]
        return self._rows(entity, _fields(own["fields"]), own["cycles"]).where(~F.col("rejected")).drop("rejected")

    def run_cycle(self, rows: DataFrame, known: Sequence[EntitySpec], cycle_id: str) -> DataFrame:
        """Run (or replay) one cycle over ``rows`` of staging, none of which an earlier cycle claimed.

        ``known`` names the entities to start with: in the first cycle they get their declared columns. Rows go to the
        entity that their object's stem stands for. Returns the cycle's report: per table its new columns and how many
        rows were taken over, loaded, and set aside for a value that doesn't fit; and in a row without entity how
        many claimed rows belong to none. Claims, one outcome per row and the cycle's status are kept in the logs.
        """
        base = self.versions.live()
        live = self.versions.read(base) if base else {"tables": {s.entity: {"fields": [asdict(f) for f in s.fields], "cycles": []} for s in known}, "cycles": []}
        if cycle_id in live["cycles"]:
            return self.spark.read.parquet(f"{self.root}/reports/cycle_id={cycle_id}")

        schema = "id bigint, object_name string, raw_payload string, entity string"
        claimed = with_entity(rows.select("id", "object_name", "raw_payload"), known)
        claimed.write.mode("overwrite").partitionBy("entity").parquet(self.state.batch(cycle_id))
        batch = self.spark.read.schema(schema).parquet(self.state.batch(cycle_id))
        append_absent(batch.select("id", F.lit(cycle_id).alias("cycle_id"), F.current_timestamp().alias("claimed_at")), self.state.claims, ("id",), unique=True)
        keys: dict[str, list] = {}
        for r in key_columns(batch.where("entity is not null"), by=("entity",)).collect():
            keys.setdefault(r["entity"], []).append(r)

        tables, report, settled = {}, [], [batch.where("entity is null").select("id", F.lit("unrouted").alias("reason"))]
        for entity in sorted({*live["tables"], *keys}):
            old = live["tables"].get(entity, {"fields": [asdict(f) for f in lineage_fields()], "cycles": []})
            fields, added = extended_fields(_fields(old["fields"]), keys.get(entity, []))
            spec = _spec(entity, fields)
            parsed = with_payload_fields(batch.where(F.col("entity") == entity), [spec])
            parsed.select(*entity_projection(spec), _bad_cast(spec).alias("rejected")).write.mode("overwrite").partitionBy("rejected").parquet(
                f"{self.state.entity(entity)}/cycle_id={cycle_id}")
            mine = self._rows(entity, fields, [cycle_id])
            settled.append(mine.select(F.col("source_id").alias("id"), F.when(F.col("rejected"), F.lit("bad_cast")).alias("reason")))
            counts = mine.agg(F.count_if(~F.col("rejected")).alias("loaded"), F.count_if("rejected").alias("rejected"))
            taken = self._rows(entity, fields, old["cycles"]).agg(F.count_if(~F.col("rejected")).alias("backfilled"))
            report.append(taken.join(counts).select(F.lit(entity).alias("entity"), F.array(*map(F.lit, added)).cast("array<string>").alias("new_columns"), "backfilled", "loaded", "rejected"))
            tables[entity] = {"fields": [asdict(f) for f in fields], "cycles": [*old["cycles"], cycle_id]}

        outcomes = _union(settled).select("id", F.lit(cycle_id).alias("cycle_id"), F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                                          "reason", F.current_timestamp().alias("settled_at"))
        append_absent(outcomes, self.state.outcomes, ("id",), unique=True)
        zero = F.lit(0).cast("bigint")
        report.append(settled[0].agg(F.count("*").alias("rejected")).select(F.lit(None).cast("string").alias("entity"), F.array().cast("array<string>").alias("new_columns"),
                                                                          zero.alias("backfilled"), zero.alias("loaded"), "rejected"))
        report = overwrite(_union(report), f"{self.root}/reports/cycle_id={cycle_id}")
        total = report.agg(F.coalesce(F.sum(F.col("loaded") + F.col("rejected")), F.lit(0)).alias("claimed"))
        status = F.when(F.col("claimed") > 0, F.lit("done")).otherwise(F.lit("no_rows"))
        append_absent(total.select(F.lit(cycle_id).alias("cycle_id"), status.alias("status"), "claimed"), self.state.cycles, ("cycle_id",), unique=True)
        if not self.versions.publish({"tables": tables, "cycles": [*live["cycles"], cycle_id]}, base):
            raise RuntimeError(f"another cycle was published while {cycle_id} ran; run it again")
        return report


def _fields(rows: Sequence[dict]) -> list[FieldSpec]:
    return [FieldSpec(**{**r, "source_keys": tuple(r["source_keys"])}) for r in rows]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
