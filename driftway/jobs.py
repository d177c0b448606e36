"""Runnable jobs: each takes a session and the folder holding the service's tables.

Every job reads whole tables from ``folder`` (``staging``, ``claims``,
``outcomes``, ``prod_*``, ``objects``, ``notifications``, ``entity_rules``,
``field_specs``) and returns a DataFrame. Jobs that write state write it under
a fresh run folder of the session's shared work folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway import specs as S
from driftway.functions.names import object_stem
from driftway.operators import (
    discovery,
    evolution,
    fields,
    identity,
    lifecycle,
    notifications,
    orders,
    profiling,
    reports,
    routing,
    staging,
    subscriptions,
)
from driftway.plans import cycle, designed_cycle, ingest, refresh, retry, storage, versions
from driftway.plans.sql import run_sql as _run_sql
from driftway.session import new_run_dir
from driftway.sources.tables import PROD_ENTITIES, read_prod_tables, read_table, table_path
from driftway.streaming import aggregates, gate, runner
from driftway.streaming import cycles as stream_cycles
from driftway.streaming import ingest as stream_ingest


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging")


def _config_specs(spark: SparkSession, folder: str) -> dict[str, S.EntitySpec]:
    return S.specs_from_tables(read_table(spark, folder, "entity_rules"), read_table(spark, folder, "field_specs"))


# --- entity tables -------------------------------------------------------------------------------

def plan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders under the plan rules, from open staged rows."""
    return routing.entity_rows(_staging(spark, folder), S.PLAN_ORDERS)


def plan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users under the plan rules; e-mail from email_address before email."""
    return routing.entity_rows(_staging(spark, folder), S.PLAN_USERS)


def plan_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback under the plan rules; e-mail from user before email."""
    return routing.entity_rows(_staging(spark, folder), S.PLAN_FEEDBACK)


def model_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders under the model rules: pending, processing or accepted rows, blanks as NULL."""
    return routing.entity_rows(_staging(spark, folder), S.MODEL_ORDERS)


def model_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users under the model rules: rows with an email or email_address key."""
    return routing.entity_rows(_staging(spark, folder), S.MODEL_USERS)


def model_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback under the model rules; a blank user gives a NULL e-mail."""
    return routing.entity_rows(_staging(spark, folder), S.MODEL_FEEDBACK)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Orders as lines, one per product, from both the single-item and the item-list form."""
    return orders.order_lines(_staging(spark, folder))


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """The plans each user address held over time, as consecutive periods."""
    return subscriptions.subscription_history(_staging(spark, folder))


# --- routing and quarantine ----------------------------------------------------------------------

def route_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan entity each open row goes to; entity NULL for unrouted rows."""
    return routing.route_entities(_staging(spark, folder), S.rule_set("plan"))


def rule_set_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Open rows and entities where the plan and model rules disagree."""
    return routing.rule_set_diff(_staging(spark, folder), S.rule_set("plan"), S.rule_set("model"))


def audit_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Values of open rows that do not fit their declared int column (rules from the config tables)."""
    cfg = _config_specs(spark, folder)
    plan = [s for s in cfg.values() if s.rule_set == "plan"]
    return routing.audit_casts(_staging(spark, folder), plan)


# --- lifecycle -----------------------------------------------------------------------------------

def staging_status_view(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of each staged row, from the claim and outcome logs."""
    return lifecycle.status_view(
        _staging(spark, folder), read_table(spark, folder, "claims"), read_table(spark, folder, "outcomes")
    )


def mark_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with every id that was ever rejected marked 'rejected'."""
    outcomes = read_table(spark, folder, "outcomes")
    ids = outcomes.where(F.col("status") == "rejected").select("id")
    return lifecycle.mark_rows(_staging(spark, folder), ids, "rejected")


def drain_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """The open buffer: staged rows never settled as accepted."""
    return lifecycle.drain_accepted(_staging(spark, folder), read_table(spark, folder, "outcomes"))


def pending_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a cycle is due: pending rows against the threshold of 10."""
    return lifecycle.pending_gate(_staging(spark, folder))


def processing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the cycle in flight, ascending."""
    return lifecycle.processing_ids(_staging(spark, folder))


def sample_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 pending rows by id, for schema design."""
    return lifecycle.sample_staging(_staging(spark, folder), 50)


# --- reports -------------------------------------------------------------------------------------

def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each live entity table."""
    prod = read_prod_tables(spark, folder)
    return reports.table_census({f"prod_{e}": df for e, df in prod.items()})


def backfill_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the next cycle must backfill existing prod rows."""
    return reports.backfill_needed(table_census(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Settled ids per cycle by status and reason, with cycle totals."""
    return reports.classification_report(read_table(spark, folder, "outcomes"))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, for the cycle in flight: backfilled, loaded and failing rows."""
    return reports.load_report(_staging(spark, folder), S.rule_set("plan"), read_prod_tables(spark, folder))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the plan tables (spec from the config tables) with observed NULL counts."""
    cfg = _config_specs(spark, folder)
    plan = [cfg[r] for r in ("plan.orders", "plan.users", "plan.feedback")]
    return reports.data_dictionary(_staging(spark, folder), plan)


# --- fields and schemas --------------------------------------------------------------------------

def json_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Date and time fields of staged payloads read as UTC timestamps."""
    return fields.timestamp_fields(_staging(spark, folder))


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """prod_users given the columns, order and types of the 'model.users' spec from the config tables."""
    spec = _config_specs(spark, folder)["model.users"]
    return evolution.conform_table(read_table(spark, folder, "prod_users"), spec)


def identity_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Plan orders, user records and feedback rows per normalised customer address."""
    return identity.identity_activity(_staging(spark, folder), S.rule_set("plan"))


# --- objects and notifications -------------------------------------------------------------------

def decode_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Object-finalize events from the push envelopes."""
    return notifications.decode_notifications(read_table(spark, folder, "notifications"))


def stale_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Finalize notices whose object cannot be fetched."""
    return notifications.stale_notifications(read_table(spark, folder, "notifications"), read_table(spark, folder, "objects"))


def latest_object_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each landed object name."""
    return notifications.latest_object_versions(read_table(spark, folder, "objects"))


def redelivered_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Objects staged more than once under different ids."""
    return staging.redelivered_payloads(_staging(spark, folder))


def validate_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed object versions that will not become JSON object payloads, with the reason."""
    return staging.validate_objects(read_table(spark, folder, "objects"))


def stage_objects_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every landed object version into a new staging table and read it back."""
    run = new_run_dir(spark, "stage_objects_batch")
    table = ingest.append_objects_to_staging(read_table(spark, folder, "objects"), f"{run}/staging")
    return table.select("generation", "bucket", "object_name", "status", "raw_payload", "is_raw")


def ingest_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the objects named by finalize notices into a new staging table and read it back."""
    run = new_run_dir(spark, "ingest_notifications")
    table = ingest.append_notifications_to_staging(
        read_table(spark, folder, "notifications"), read_table(spark, folder, "objects"), f"{run}/staging"
    )
    return table.select("message_id", "bucket", "object_name", "generation", "status", "raw_payload")


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every notice; object versions that no notice leads to are written as a list, to be staged."""
    run = new_run_dir(spark, "ingest_report")
    notices, objects = read_table(spark, folder, "notifications"), read_table(spark, folder, "objects")
    targets = storage.overwrite(notifications.notice_targets(notices, objects), f"{run}/targets")
    unannounced = storage.overwrite(notifications.unannounced_objects(targets, objects), f"{run}/unannounced")
    return notifications.ingest_report(notices, targets, unannounced)


# --- lifecycle writes ----------------------------------------------------------------------------

CLAIM_CYCLE_ID = "c0ffee00"


def claim_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Claim every row neither log mentions for cycle c0ffee00, appending to a claim log."""
    run = new_run_dir(spark, "claim_pending")
    claims = read_table(spark, folder, "claims")
    outcomes = read_table(spark, folder, "outcomes")
    new = lifecycle.claim_pending(
        _staging(spark, folder), claims.where(F.col("cycle_id") != CLAIM_CYCLE_ID), outcomes, CLAIM_CYCLE_ID
    ).withColumn("claimed_at", F.current_timestamp())
    log = storage.append_absent(new, f"{run}/claims", ("id", "cycle_id"))
    return log.where(F.col("cycle_id") == CLAIM_CYCLE_ID).select("id", "cycle_id")


def settle_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per row of the cycle in flight, appended to an outcome log."""
    run = new_run_dir(spark, "settle_cycle")
    stg = _staging(spark, folder)
    cycle_of = lifecycle.latest_claims(read_table(spark, folder, "claims"))
    settled = lifecycle.settle_in_flight(stg, S.rule_set("plan"))
    log_rows = settled.join(cycle_of, "id", "left").select(
        "id", F.coalesce("cycle_id", F.lit("unclaimed")).alias("cycle_id"), "status", "reason",
        F.current_timestamp().alias("settled_at"),
    )
    log = storage.append_absent(log_rows, f"{run}/outcomes", ("id",))
    return log.select("id", "status", "reason")


def reject_unsettled(spark: SparkSession, folder: str) -> DataFrame:
    """Reject claimed rows that have no outcome, appending to an outcome log."""
    run = new_run_dir(spark, "reject_unsettled")
    rejected = lifecycle.reject_unsettled(
        _staging(spark, folder), read_table(spark, folder, "claims"), read_table(spark, folder, "outcomes")
    ).withColumn("settled_at", F.current_timestamp())
    log = storage.append_absent(rejected, f"{run}/outcomes", ("id",))
    return log.select("id", "cycle_id", "status", "reason")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the open rows the plan rules cannot load to a quarantine table, with the reason."""
    run = new_run_dir(spark, "quarantine_bad_rows")
    rows = routing.quarantined_rows(_staging(spark, folder), S.rule_set("plan"))
    return storage.overwrite(rows, f"{run}/quarantine").select("id", "object_name", "reason")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load plan orders into a copy of prod_orders, skipping source ids already present."""
    run = new_run_dir(spark, "insert_if_absent")
    target = f"{run}/prod_orders"
    storage.overwrite(read_table(spark, folder, "prod_orders"), target)
    return refresh.append_entity(_staging(spark, folder), S.PLAN_ORDERS, target)


# --- profiling -----------------------------------------------------------------------------------

def profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per object stem with their frequency and JSON value types."""
    return profiling.profile_keys(_staging(spark, folder))


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred column type per stem and key."""
    return profiling.infer_types(_staging(spark, folder))


def sampled_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Types inferred from the first 50 pending payloads per stem, next to the full inference."""
    return profiling.sampled_infer_types(_staging(spark, folder), 50)


def name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """A legal, unique column name for every top-level key."""
    return profiling.name_columns(_staging(spark, folder))


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values per key, to spot keys holding identifiers."""
    return profiling.approx_distinct_values(_staging(spark, folder))


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate payload size quantiles per stem."""
    return profiling.payload_size_quantiles(_staging(spark, folder))


def top_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent identity addresses."""
    return profiling.top_identities(_staging(spark, folder), 20)


def drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and stem, the share of payloads carrying keys no plan rule declares."""
    known = {k for s in S.rule_set("plan") for f in s.fields for k in f.source_keys} | {
        k for s in S.rule_set("plan") for k in s.any_keys
    }
    return profiling.drift_by_day(_staging(spark, folder), sorted(known))


def key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that travel together (Jaccard >= 0.3, transitively)."""
    return profiling.key_groups(_staging(spark, folder), 0.3)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses linked transitively through payloads carrying two of them."""
    return identity.identity_clusters(_staging(spark, folder))


# --- evolution -----------------------------------------------------------------------------------

def _user_rows(spark: SparkSession, folder: str) -> DataFrame:
    stg = _staging(spark, folder)
    flagged = routing.with_payload_fields(stg)
    return flagged.where(routing.entity_filter(S.PLAN_USERS, with_status=False)).drop(routing.FIELDS)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The users schema evolved to cover every prod column and every key of staged user rows."""
    return evolution.evolve_schema(read_table(spark, folder, "prod_users"), _user_rows(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """New columns and type changes of staged user rows against prod_users."""
    return evolution.schema_drift(read_table(spark, folder, "prod_users"), _user_rows(spark, folder))


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild users under the 'model.users' spec: prod rows backfilled, then the cycle's new rows."""
    run = new_run_dir(spark, "backfill")
    spec = _config_specs(spark, folder)["model.users"]
    new_rows = routing.entity_rows(_staging(spark, folder).where(F.col("status") == "processing"), spec)
    rebuilt = evolution.backfill(read_table(spark, folder, "prod_users"), new_rows, spec)
    return storage.overwrite(rebuilt, f"{run}/candidate_users")


# --- cycles and whole-table jobs -----------------------------------------------------------------

def _plan_specs(spark: SparkSession, folder: str) -> list[S.EntitySpec]:
    cfg = _config_specs(spark, folder)
    return [cfg[f"plan.{e}"] for e in S.ENTITIES]


def run_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One full plan cycle over the pending rows: claim, route, load, settle; replaying it adds nothing."""
    run = new_run_dir(spark, "run_cycle")
    cycle_id = run.rstrip("/").rsplit("/", 1)[-1][:8]
    stg = _staging(spark, folder)
    pending = stg.where(F.col("status") == "pending").select("id")
    return cycle.run_cycle(stg, pending, _plan_specs(spark, folder), cycle.CycleState(run), cycle_id)


def bootstrap_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Two cycles from nothing: the first designs and loads all tables, the second adds what drifted objects bring."""
    tables = designed_cycle.DesignedTables(spark, new_run_dir(spark, "bootstrap_cycles"))
    stg, known = _staging(spark, folder), _plan_specs(spark, folder)
    drifted = object_stem(F.col("object_name")).startswith("evolve-")
    first = tables.run_cycle(stg.where(~drifted), known, "bootstrap-1")
    second = tables.run_cycle(stg.where(drifted), known, "bootstrap-2")
    return first.select(F.lit(1).alias("cycle"), "*").unionByName(second.select(F.lit(2).alias("cycle"), "*"))


def retry_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the rows that the outcome log still rejects, under the entity that their object's stem names."""
    run = new_run_dir(spark, "retry_rejected")
    state = cycle.CycleState(run)
    storage.overwrite(read_table(spark, folder, "outcomes"), state.outcomes)
    return retry.retry_rejected(_staging(spark, folder), _plan_specs(spark, folder), state, run.rsplit("/", 1)[-1])


def rebuild_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the three model tables; rows with bad integer casts are quarantined."""
    run = new_run_dir(spark, "rebuild_model_tables")
    return refresh.rebuild_tables(_staging(spark, folder), S.rule_set("model"), f"{run}/model")


def promote_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan tables built from staging as the live prod tables."""
    run = new_run_dir(spark, "promote_tables")
    stg = _staging(spark, folder)
    candidates = {s.entity: routing.entity_rows(stg, s) for s in S.rule_set("plan")}
    previous = {e: table_path(folder, f"prod_{e}") for e in PROD_ENTITIES}
    return refresh.promote(spark, candidates, previous, run, version=run.rsplit("/", 1)[-1])


def publish_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan tables over the live ones, refuse the model tables built on the old version, retry, restore."""
    stg = _staging(spark, folder)
    plan, model = ({s.entity: routing.entity_rows(stg, s) for s in S.rule_set(name)} for name in ("plan", "model"))
    live = versions.TableVersions(spark, new_run_dir(spark, "publish_versions"))
    live.publish({e: table_path(folder, f"prod_{e}") for e in PROD_ENTITIES}, 0)
    return live.attempts([(plan, 1), (model, 1), (model, None), (1, None)])


def evolve_and_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Evolve each plan table's schema from the claimed rows and rebuild it with old and new rows."""
    run = new_run_dir(spark, "evolve_and_backfill")
    return refresh.evolve_and_backfill(
        _staging(spark, folder), read_prod_tables(spark, folder), S.rule_set("plan"), f"{run}/candidates"
    )


ENTITY_BALANCE_SQL = """
SELECT e.entity,
       p.rows AS prod_rows,
       c.rows AS candidate_rows,
       c.rows - p.rows AS difference
FROM (SELECT 'orders' AS entity UNION ALL SELECT 'users' UNION ALL SELECT 'feedback') e
JOIN (SELECT 'orders' AS entity, count(*) AS rows FROM prod_orders
      UNION ALL SELECT 'users', count(*) FROM prod_users
      UNION ALL SELECT 'feedback', count(*) FROM prod_feedback) p ON p.entity = e.entity
JOIN (SELECT 'orders' AS entity, count(*) AS rows FROM candidate_orders
      UNION ALL SELECT 'users', count(*) FROM candidate_users
      UNION ALL SELECT 'feedback', count(*) FROM candidate_feedback) c ON c.entity = e.entity
"""


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Caller SQL over staging, candidate and prod tables; here, prod versus candidate row counts."""
    stg = _staging(spark, folder)
    tables = {"staging": stg}
    tables.update({f"prod_{e}": df for e, df in read_prod_tables(spark, folder).items()})
    tables.update({f"candidate_{s.entity}": routing.entity_rows(stg, s) for s in S.rule_set("plan")})
    return _run_sql(spark, ENTITY_BALANCE_SQL, tables)


# --- discovery -----------------------------------------------------------------------------------

def discover_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities and routing keys found from object stems and key profiles, matched to the plan rules."""
    return discovery.discover_entities(_staging(spark, folder), _plan_specs(spark, folder))


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate synonym keys within each stem, scored."""
    return discovery.suggest_aliases(_staging(spark, folder))


def classify_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Each profiled payload's entity predicted from its keys and values."""
    return discovery.classify_entities(_staging(spark, folder))


# --- streams -------------------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stage landed objects as a stream into a staging table, then restart once to show nothing is redone."""
    run = new_run_dir(spark, "ingest_stream")
    staging_path, checkpoint = f"{run}/staging", f"{run}/checkpoint"
    for _ in range(2):
        objects = runner.table_stream(spark, folder, "objects")
        runner.run_to_end(stream_ingest.start_ingest(objects, staging_path, checkpoint))
    return spark.read.parquet(staging_path).select("generation", "bucket", "object_name", "status", "raw_payload")


def _staging_aggregate(spark: SparkSession, folder: str, job: str, build) -> DataFrame:
    run = new_run_dir(spark, job)
    result, checkpoint = f"{run}/result", f"{run}/checkpoint"
    for _ in range(2):
        stream = build(runner.table_stream(spark, folder, "staging"))
        runner.run_to_end(runner.start_complete(stream, result, checkpoint))
    return spark.read.parquet(result)


def stream_profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key profile kept current over a stream of staged rows, restarted once from its checkpoint."""
    return _staging_aggregate(spark, folder, "stream_profile_keys", aggregates.profile_keys_stream)


def arrivals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per hour of arrival and stem, counted as a stream, late rows included."""
    return _staging_aggregate(spark, folder, "arrivals_by_hour", aggregates.arrivals_by_hour_stream)


def stream_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of staged rows each plan entity takes, as a stream."""
    plan = S.rule_set("plan")
    counts = _staging_aggregate(spark, folder, "stream_route_counts", lambda s: aggregates.route_counts_stream(s, plan))
    return aggregates.with_idle_entities(counts, plan)


def threshold_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Stage landed objects as a stream and run a plan cycle whenever at least 10 rows are pending."""
    run = new_run_dir(spark, "threshold_cycles")
    state = cycle.CycleState(run)
    base_logs = [read_table(spark, folder, "claims"), read_table(spark, folder, "outcomes")]
    objects = runner.table_stream(spark, folder, "objects")
    query = stream_cycles.start_threshold_cycles(
        objects, _staging(spark, folder), base_logs, _plan_specs(spark, folder), state, f"{run}/checkpoint",
        run_tag=run.rsplit("/", 1)[-1],
    )
    runner.run_to_end(query)
    return spark.read.parquet(f"{run}/gate")


def stream_threshold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arriving objects, whether a cycle ran and how many rows it claimed; the stream is restarted once."""
    run = new_run_dir(spark, "stream_threshold_gate")
    opening = _staging(spark, folder).where(F.col("status") == "pending").count()
    for _ in range(2):
        objects = runner.table_stream(spark, folder, "objects")
        runner.run_to_end(gate.start_gate_log(objects, opening, f"{run}/log", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/log")
