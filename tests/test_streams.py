"""Streams stopped half-way and restarted from their checkpoints end where the batch jobs do."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from driftway.operators import profiling, routing
from driftway.plans.ingest import staged_rows_from_objects
from driftway.specs import rule_set
from driftway.streaming import aggregates, ingest, runner
from driftway.sources.tables import read_table


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` separate files in separate sub-folders; return their paths."""
    paths = []
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        p = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, parts: list[str], inbox: str, upto: int) -> None:
    """Link the first ``upto`` parts into the stream's input folder; each part lands once."""
    for i, p in enumerate(parts[:upto]):
        target = os.path.join(inbox, f"part{i}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), target)


def _restarted_aggregate(spark, staging, build, parts: int = 4):
    work = tempfile.mkdtemp(prefix="stream-test-")
    split = _split(staging, os.path.join(work, "split"), parts)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    result, checkpoint = os.path.join(work, "result"), os.path.join(work, "ck")
    for upto in (parts // 2, parts, parts):
        _feed(spark, split, inbox, upto)
        stream = build(runner.folder_stream(spark, inbox, staging.schema, max_files_per_trigger=1))
        runner.run_to_end(runner.start_complete(stream, result, checkpoint))
    return spark.read.parquet(result)


def _same(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb


def test_profile_stream_restart_matches_batch(spark, sf_medium):
    staging = read_table(spark, sf_medium, "staging")
    got = _restarted_aggregate(spark, staging, aggregates.profile_keys_stream)
    _same(got.select(*profiling.profile_keys(staging).columns), profiling.profile_keys(staging))


def test_route_count_stream_restart_matches_batch(spark, sf_medium):
    staging = read_table(spark, sf_medium, "staging")
    got = _restarted_aggregate(spark, staging, lambda s: aggregates.route_counts_stream(s, rule_set("plan")))
    flags = routing.route_flags(staging, rule_set("plan"), with_status=False)
    want = {}
    for r in flags.select("take_orders", "take_users", "take_feedback").collect():
        taken = [e for e in ("orders", "users", "feedback") if r[f"take_{e}"]] or ["none"]
        for e in taken:
            want[e] = want.get(e, 0) + 1
    assert {r["entity"]: r["rows"] for r in got.collect()} == want


def test_arrivals_stream_counts_late_rows(spark, odd_dir):
    staging = read_table(spark, odd_dir, "staging")
    got = _restarted_aggregate(spark, staging, aggregates.arrivals_by_hour_stream)
    assert got.agg(F.sum("rows")).first()[0] == staging.count()
    want = staging.select(
        F.date_trunc("hour", F.col("received_at").cast("timestamp")).alias("window_start"),
        F.regexp_replace(F.regexp_replace(F.regexp_extract("object_name", r"([^/]*)$", 1), r"\.[^.]*$", ""),
                         r"-[0-9]+$", "").alias("stem"),
    ).groupBy("window_start", "stem").count()
    _same(got.select("window_start", "stem", "rows"), want)


def test_ingest_stream_restart_stages_each_generation_once(spark, sf_small):
    objects = read_table(spark, sf_small, "objects")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    split = _split(objects, os.path.join(work, "split"), 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    staging_path, checkpoint = os.path.join(work, "staging"), os.path.join(work, "ck")
    for upto in (1, 3, 4, 4):
        _feed(spark, split, inbox, upto)
        stream = runner.folder_stream(spark, inbox, objects.schema, max_files_per_trigger=1)
        runner.run_to_end(ingest.start_ingest(stream, staging_path, checkpoint))
    staged = spark.read.parquet(staging_path)
    assert staged.count() == objects.count()
    assert staged.select("generation").distinct().count() == objects.count()
    want = staged_rows_from_objects(objects).select("generation", "raw_payload", "is_raw")
    _same(staged.select("generation", "raw_payload", "is_raw"), want)


def test_threshold_cycles_claim_every_pending_row_once(spark, sf_small):
    from driftway import specs as S
    from driftway.plans.cycle import CycleState
    from driftway.streaming import cycles

    objects = read_table(spark, sf_small, "objects")
    staging = read_table(spark, sf_small, "staging")
    logs = [read_table(spark, sf_small, "claims"), read_table(spark, sf_small, "outcomes")]
    work = tempfile.mkdtemp(prefix="cycles-test-")
    split = _split(objects, os.path.join(work, "split"), 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    state = CycleState(os.path.join(work, "state"))
    for upto in (1, 2, 4):
        _feed(spark, split, inbox, upto)
        stream = runner.folder_stream(spark, inbox, objects.schema, max_files_per_trigger=1)
        query = cycles.start_threshold_cycles(stream, staging, logs, S.rule_set("plan"), state,
                                              os.path.join(work, "ck"), run_tag="feed", threshold=10)
        runner.run_to_end(query)
    gate = spark.read.parquet(f"{state.root}/gate").orderBy("batch_id").collect()
    assert [g.batch_id for g in gate] == list(range(len(gate)))
    claims = spark.read.parquet(state.claims)
    outcomes = spark.read.parquet(state.outcomes)
    assert claims.count() == claims.select("id").distinct().count() == outcomes.count()
    logged = logs[0].select("id").unionByName(logs[1].select("id"))
    backlog = staging.select("id").join(logged, "id", "left_anti").count()
    last_pending = spark.read.parquet(f"{state.root}/pending/batch={gate[-1].batch_id}").count()
    assert claims.count() + last_pending == backlog + objects.count()
    assert sum(g.claimed for g in gate) == claims.count()


def test_threshold_cycle_stopped_after_any_write_settles_every_claimed_row_once(spark, tmp_path, monkeypatch):
    from driftway import specs as S
    from driftway.plans import cycle as plan
    from driftway.sources.tables import read_table
    from driftway.streaming import cycles

    # Made-up rows: twelve staged before the stream, three objects that arrive with it.
    staging = spark.range(12).selectExpr(
        "id", "concat('order-', id, '.json') object_name", "'pending' status",
        """'{"customer_email": "a@example.test", "item": "ink"}' raw_payload""")
    staging.write.parquet(str(tmp_path / "staging.parquet"))
    staging = read_table(spark, str(tmp_path), "staging")
    objects = spark.range(100, 103).selectExpr(
        "id generation", "'landing' bucket", "concat('2026/user-', id, '.json') object_name",
        "current_timestamp() updated_at", "10L size", "'application/json' content_type",
        """cast('{"email": "b@example.test"}' as binary) content""")
    objects.coalesce(1).write.parquet(str(tmp_path / "objects"))
    none = spark.createDataFrame([], "id long")
    real = {(m, f): getattr(m, f) for m in (cycles, plan) for f in ("overwrite", "append_absent")}

    stop_after = finished = 0
    while not finished:
        stop_after += 1
        writes = [0]

        def stopping(write):
            def call(*args, **kwargs):
                result = write(*args, **kwargs)
                writes[0] += 1
                if writes[0] == stop_after:
                    raise RuntimeError("stopped by the test")
                return result
            return call

        state = plan.CycleState(str(tmp_path / f"state{stop_after}"))

        def run():
            stream = runner.folder_stream(spark, str(tmp_path / "objects"), objects.schema)
            runner.run_to_end(cycles.start_threshold_cycles(
                stream, staging, [none], S.rule_set("plan"), state, f"{state.root}-progress", run_tag="stops"))

        for (module, name), write in real.items():
            monkeypatch.setattr(module, name, stopping(write))
        try:
            run()
            finished = writes[0] < stop_after
        except Exception as stopped:
            assert "stopped by the test" in str(stopped)
        for (module, name), write in real.items():
            monkeypatch.setattr(module, name, write)
        run()
        outcomes = spark.read.parquet(state.outcomes)
        assert outcomes.count() == outcomes.select("id").distinct().count() == spark.read.parquet(state.claims).count() == 15
        assert spark.read.parquet(state.cycles).select("status", "claimed").collect() == [("done", 15)]
        assert [(g.pending, g.claimed) for g in spark.read.parquet(f"{state.root}/gate").collect()] == [(15, 15)]
    assert stop_after > 8
