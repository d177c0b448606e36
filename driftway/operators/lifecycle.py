"""Row lifecycle over append-only logs.

Staged rows are never updated in place. A row's current state is derived from
two append-only logs: ``claims`` (id, cycle_id, claimed_at) and ``outcomes``
(id, cycle_id, status, reason, settled_at). Replayed log rows are harmless:
every operator reduces the logs per id with a partially aggregated
``groupBy(id)`` before joining, so duplicates never multiply rows and a hot id
is collapsed map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.operators.routing import route_flags, settle_outcomes
from driftway.sources.tables import scan_staging
from driftway.specs import EntitySpec

DEFAULT_THRESHOLD = 10


def latest_first(ts: str) -> Column:
    """The smaller, the later. Stored times without zone are compared as they are, whatever the session's zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' - {ts}")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per id: the latest ``settled_at``; on ties ``rejected`` wins."""
    order = F.struct(
        F.col("settled_at").alias("t"),
        (F.col("status") == F.lit("rejected")).alias("rejected"),
        F.coalesce(F.col("reason"), F.lit("")).alias("reason"),
        F.col("cycle_id").alias("cycle_id"),
    )
    picked = F.max_by(F.struct("status", "reason", "cycle_id"), order)
    return outcomes.groupBy("id").agg(picked.alias("o")).select("id", "o.status", "o.reason", "o.cycle_id")


def latest_claims(claims: DataFrame) -> DataFrame:
    """One claim per id: the latest ``claimed_at``; on ties the smallest cycle id."""
    order = F.struct(latest_first("claimed_at").alias("t"), F.col("cycle_id").alias("c"))
    return claims.groupBy("id").agg(F.min_by("cycle_id", order).alias("cycle_id"))


def status_view(staging: DataFrame, claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current status of every staged row; the stored status column is ignored."""
    o = latest_outcomes(outcomes).select(
        "id", F.col("status").alias("o_status"), F.col("reason").alias("o_reason"), F.col("cycle_id").alias("o_cycle")
    )
    c = latest_claims(claims).select("id", F.col("cycle_id").alias("c_cycle"))
    joined = staging.select("id").join(o, "id", "left").join(c, "id", "left")
    return joined.select(
        "id",
        F.when(F.col("o_status").isNotNull(), F.col("o_status"))
        .when(F.col("c_cycle").isNotNull(), F.lit("processing"))
        .otherwise(F.lit("pending"))
        .alias("status"),
        F.coalesce(F.col("o_cycle"), F.col("c_cycle")).alias("cycle_id"),
        F.when(F.col("o_status").isNotNull(), F.col("o_reason")).alias("reason"),
    )


def logged_ids(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct ids either log mentions; duplicates collapse map-side, so a replayed id cannot skew a join."""
    return claims.select("id").unionByName(outcomes.select("id")).distinct()


def claim_pending(staging: DataFrame, claims: DataFrame, outcomes: DataFrame, cycle_id: str) -> DataFrame:
    """Claims for every staged row that neither log mentions yet."""
    pending = staging.select("id").join(logged_ids(claims, outcomes), "id", "left_anti")
    return pending.select("id", F.lit(cycle_id).alias("cycle_id"))


def reject_unsettled(staging: DataFrame, claims: DataFrame, outcomes: DataFrame,
                     reason: str = "load_failed") -> DataFrame:
    """Rejections for claimed rows that have no outcome, under their latest claim's cycle."""
    open_claims = (
        latest_claims(claims)
        .join(staging.select("id"), "id", "left_semi")
        .join(outcomes.select("id").distinct(), "id", "left_anti")
    )
    return open_claims.select("id", "cycle_id", F.lit("rejected").alias("status"), F.lit(reason).alias("reason"))


def mark_rows(staging: DataFrame, ids: DataFrame, status: str) -> DataFrame:
    """Set ``status`` on the staged rows whose id is in ``ids``; others keep theirs."""
    marked = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    return staging.select("id", "status").join(marked, "id", "left").select(
        "id", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status")).alias("status")
    )


def drain_accepted(staging: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The open buffer: staged rows never settled as accepted."""
    accepted = outcomes.where(F.col("status") == "accepted").select("id").distinct()
    return staging.select("id", "object_name", "status").join(accepted, "id", "left_anti")


def pending_gate(staging: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: pending count, threshold and whether a cycle is due."""
    pending = F.count_if(F.col("status") == "pending")
    return staging.agg(pending.alias("pending")).select(
        F.col("pending").cast("bigint").alias("pending"),
        F.lit(threshold).cast("int").alias("threshold"),
        F.when(F.col("pending") >= threshold, F.lit("cycle")).otherwise(F.lit("buffered")).alias("decision"),
    )


def processing_ids(staging: DataFrame) -> DataFrame:
    """Ids of the cycle in flight, ascending."""
    return staging.where(F.col("status") == "processing").select("id").orderBy("id")


def sample_staging(staging: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` pending rows with the smallest ids: a repeatable top-k, not a scan."""
    return (
        staging.where(F.col("status") == "pending")
        .select("id", "object_name", "raw_payload")
        .orderBy("id")
        .limit(n)
    )


def settle_in_flight(staging: DataFrame, specs: Sequence[EntitySpec], policy: str = "row") -> DataFrame:
    """Outcome of each row of the cycle in flight (stored status 'processing').

    ``policy="row"`` judges every row: ``unrouted`` and ``bad_cast`` rows are
    rejected, the rest accepted. ``policy="cycle"`` judges the cycle as a
    whole: every row is accepted if any row loaded, else every row is
    rejected as ``load_failed``.
    """
    flagged = route_flags(scan_staging(staging, ["processing"]), specs, with_status=False)
    settled = settle_outcomes(flagged, specs).select("id", "status", "reason")
    if policy == "row":
        return settled
    if policy != "cycle":
        raise ValueError(f"unknown settle policy: {policy!r}")
    # One row with the cycle's loaded count; joining it to every row is a broadcast of a single row.
    loaded = settled.agg(F.count_if(F.col("status") == "accepted").alias("loaded"))
    return settled.crossJoin(F.broadcast(loaded)).select(
        "id",
        F.when(F.col("loaded") > 0, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("loaded") > 0, F.lit(None).cast("string")).otherwise(F.lit("load_failed")).alias("reason"),
    )
