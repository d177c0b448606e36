"""Retrying rejected rows under the entity that their object's stem names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.functions.payload import is_unreadable_int
from driftway.operators.discovery import with_entity
from driftway.operators.lifecycle import latest_first
from driftway.operators.routing import entity_bad_cast, entity_projection, with_payload_fields
from driftway.plans.cycle import CycleState
from driftway.plans.storage import append_absent, overwrite
from driftway.specs import EntitySpec


def still_rejected(outcomes: DataFrame) -> DataFrame:
    """Ids whose latest outcome is a rejection, with its reason (the smallest of equally late ones) and time."""
    rejected = F.col("status") == "rejected"
    order = F.struct(latest_first("settled_at").alias("t"), (~rejected).alias("accepted"), F.col("reason").isNull().alias("none"), "reason")
    latest = outcomes.groupBy("id").agg(F.min_by(F.struct("status", "reason", "settled_at"), order).alias("o"))
    return latest.where("o.status = 'rejected'").select("id", F.col("o.reason").alias("previous_reason"), F.col("o.settled_at").alias("rejected_at"))


def retry_rejected(staging: DataFrame, specs: Sequence[EntitySpec], state: CycleState, cycle_id: str) -> DataFrame:
    """Load what the outcome log at ``state.outcomes`` still rejects into the entity that each row's stem names.

    A row without keys belongs to no entity and stays 'unrouted'; a value that doesn't fit its declared integer column
    keeps it out as 'bad_cast'. A missing identity doesn't. Accepted rows are appended to their entity's table, keyed on
    ``source_id``; an entity without declared columns keeps the payload whole. One new outcome per retried row is
    appended last, so an interrupted retry is repeated and a finished one retries only what is still rejected.
    Returns id, previous_reason, entity, status and reason.
    """
    spark = staging.sparkSession
    outcomes = spark.read.parquet(state.outcomes)
    rows = staging.select("id", "object_name", "raw_payload").join(still_rejected(outcomes), "id")
    parsed = with_payload_fields(with_entity(rows, specs, staging))
    bad = F.lit(False)
    for s in specs:
        bad = bad | (F.col("entity").eqNullSafe(s.entity) & entity_bad_cast(s, is_unreadable_int))
    reason = F.when(F.col("entity").isNull(), F.lit("unrouted")).when(bad, F.lit("bad_cast"))
    retried = overwrite(parsed.select("id", "object_name", "raw_payload", "previous_reason", "rejected_at", "entity", reason.alias("reason")), f"{state.batch(cycle_id)}/retried")

    loaded = retried.where("reason is null")
    declared = {s.entity: s for s in specs}
    for entity in [r[0] for r in loaded.select("entity").distinct().collect()]:
        own = loaded.where(F.col("entity") == entity)
        if entity in declared:
            own = with_payload_fields(own, [declared[entity]]).select(*entity_projection(declared[entity]))
        else:
            own = own.select(F.col("id").alias("source_id"), F.col("object_name").alias("source_object"), "raw_payload")
        append_absent(own, state.entity(entity), ("source_id",), unique=True)

    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    # Later than the rejection even if the log's clock was ahead.
    now = F.greatest(F.current_timestamp().cast("timestamp_ntz"), F.col("rejected_at").cast("timestamp_ntz") + F.expr("interval 1 microsecond"))
    new = retried.select("id", F.lit(cycle_id).alias("cycle_id"), status.alias("status"), "reason", now.cast(outcomes.schema["settled_at"].dataType).alias("settled_at"))
    append_absent(new, state.outcomes, ("id", "cycle_id"), unique=True)
    return retried.select("id", "previous_reason", "entity", status.alias("status"), "reason")
