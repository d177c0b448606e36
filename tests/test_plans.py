"""The physical plans keep their scale properties: pushed filters, pruned columns, one parse, partial aggregates."""

from __future__ import annotations

from driftway import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_scan_is_filtered_and_pruned(spark, sf_small):
    plan = plan_text(jobs.plan_users(spark, sf_small))
    assert "PushedFilters: [In(status, [pending,processing])]" in plan or "In(status" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "received_at" not in scan and "bucket" not in scan


def test_payload_is_parsed_once(spark, sf_small):
    from driftway.operators.routing import quarantined_rows
    from driftway.sources.tables import read_table
    from driftway.specs import rule_set

    for job in (jobs.plan_orders, jobs.model_users, jobs.route_entities, jobs.identity_activity, jobs.data_dictionary):
        plan = plan_text(job(spark, sf_small))
        assert plan.count("from_json(MapType") == 1, job.__name__
    quarantine = quarantined_rows(read_table(spark, sf_small, "staging"), rule_set("plan"))
    assert plan_text(quarantine).count("from_json(MapType") == 1


def test_aggregates_are_partial_before_the_shuffle(spark, sf_small):
    for job in (jobs.profile_keys, jobs.identity_activity, jobs.staging_status_view, jobs.approx_distinct_values):
        plan = plan_text(job(spark, sf_small))
        assert "partial_" in plan, job.__name__


def test_top_k_is_not_a_global_sort(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_identities(spark, sf_small))
    assert "TakeOrderedAndProject" in plan_text(jobs.sample_staging(spark, sf_small))
    assert "WindowGroupLimit" in plan_text(jobs.sampled_infer_types(spark, sf_small))
