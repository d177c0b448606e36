"""One processing cycle: claim, route, load, settle — replayable.

State lives in append-only Parquet tables under one folder: ``claims``,
``outcomes``, one table per entity, a report row per cycle (``cycles``: status
and claimed count), and one ``batch`` table per cycle. Every write is keyed (claims and outcomes on ``id``, entity tables on
``source_id``), so replaying a cycle with the same id writes nothing new. The
claimed batch is written once and re-read for the entity loads and the
outcomes, which cuts its lineage and keeps a lost executor from re-parsing
the whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.operators.routing import entity_projection, route_flags, settle_outcomes, with_payload_fields
from driftway.plans.storage import append_absent, overwrite, path_exists
from driftway.specs import EntitySpec


@dataclass(frozen=True)
class CycleState:
    root: str

    @property
    def claims(self) -> str:
        return f"{self.root}/claims"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def cycles(self) -> str:
        return f"{self.root}/cycles"

    def entity(self, name: str) -> str:
        return f"{self.root}/entities/{name}"

    def batch(self, cycle_id: str) -> str:
        return f"{self.root}/batches/cycle_id={cycle_id}"


def run_cycle(staging: DataFrame, claimable_ids: DataFrame, specs: Sequence[EntitySpec], state: CycleState,
              cycle_id: str) -> DataFrame:
    """Run (or replay) one cycle; returns id, status, reason, entities for each row it claimed."""
    spark = staging.sparkSession
    claims = claimable_ids.select("id").distinct().select(
        "id", F.lit(cycle_id).alias("cycle_id"), F.current_timestamp().alias("claimed_at")
    )
    append_absent(claims, state.claims, ("id",), unique=True)
    mine = spark.read.parquet(state.claims).where(F.col("cycle_id") == cycle_id).select("id")
    batch = staging.select("id", "object_name", "raw_payload").join(mine, "id", "left_semi")
    flagged = route_flags(batch, specs, with_status=False)
    settled = settle_outcomes(flagged, specs)
    written = overwrite(
        batch.join(settled, "id").withColumn("cycle_id", F.lit(cycle_id)), state.batch(cycle_id)
    )
    for spec in specs:
        taken = written.where(F.array_contains("entities", spec.entity))
        rows = with_payload_fields(taken, [spec]).select(*entity_projection(spec))
        append_absent(rows, state.entity(spec.entity), ("source_id",), unique=True)
    outcomes = written.select(
        "id", "cycle_id", "status", "reason", "entities", F.current_timestamp().alias("settled_at")
    )
    append_absent(outcomes, state.outcomes, ("id",), unique=True)
    result = (
        spark.read.parquet(state.outcomes)
        .where(F.col("cycle_id") == cycle_id)
        .select("id", "status", "reason", "entities")
    )
    append_absent(cycle_summary(result, cycle_id), state.cycles, ("cycle_id",), unique=True)
    return result


def cycle_summary(result: DataFrame, cycle_id: str) -> DataFrame:
    """Cycle status ('done' or 'no_rows') and claimed count, from a cycle's result."""
    return result.agg(F.count(F.lit(1)).alias("claimed")).select(
        F.lit(cycle_id).alias("cycle_id"),
        F.when(F.col("claimed") == 0, F.lit("no_rows")).otherwise(F.lit("done")).alias("status"),
        "claimed",
    )


def unlogged_ids(staging: DataFrame, state: CycleState, extra_logs: Sequence[DataFrame] = ()) -> DataFrame:
    """Ids of staged rows that no claim or outcome log mentions."""
    spark = staging.sparkSession
    logs = [df.select("id") for df in extra_logs]
    for path in (state.claims, state.outcomes):
        if path_exists(spark, path):
            logs.append(spark.read.parquet(path).select("id"))
    ids = staging.select("id")
    if not logs:
        return ids
    seen = logs[0]
    for other in logs[1:]:
        seen = seen.unionByName(other)
    return ids.join(seen.distinct(), "id", "left_anti")
