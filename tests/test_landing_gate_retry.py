"""Staging of landed files, the decision log of the gate, and retries. All files and payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark import TaskContext

from driftway import jobs
from driftway import specs as S
from driftway.plans import storage
from driftway.plans.cycle import CycleState
from driftway.plans.ingest import stage_landed_files
from driftway.plans.retry import retry_rejected
from driftway.sources import landing
from driftway.streaming import gate, runner
from tests import brute as B

FILES = {"a/2026/01/01/order-1.json": b'{"item": 1}', "a/_hidden.json": b"[1]", "a/.dot": b"x", "b/empty.txt": b"", "b/two words%20#?.JSON": b'{"a": 1}\n{"b": 2}',
         "b/\xc3\xa9t\xc3\xa9.json": b'{"item": 1}', "b/c/d/e/f.bin": b"\xff\xfe\xfd", "b/large.txt": b"z" * 300_000}


def write_files(files):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
    return folder


def test_every_landed_file_is_staged_once(spark):
    folder, staging = write_files(FILES), tempfile.mkdtemp(prefix="staging-") + "/t"

    def release(path):
        if path.endswith(".dot"):
            raise PermissionError(path)
        os.remove(path)

    got = {f"{r['bucket']}/{r['object_name']}": r for r in stage_landed_files(spark, folder, staging, release).collect()}
    assert set(got) == set(FILES)
    for name, content in FILES.items():
        assert json.loads(got[name]["raw_payload"]) == B.payload_of(content)[0], name
        assert (got[name]["size"], got[name]["status"], got[name]["source_left"]) == (len(content), "pending", name == "a/.dot")
        assert os.path.exists(f"{folder}/{name}") == (name == "a/.dot")
    # The file that could not be removed isn't staged again; a new one is, under an id of its own.
    with open(f"{folder}/a/new", "wb") as f:
        f.write(b"1")
    again = {r["object_name"]: r["source_left"] for r in stage_landed_files(spark, folder, staging, os.remove).collect()}
    assert again == {".dot": False, "new": False}
    assert stage_landed_files(spark, folder, staging, os.remove).count() == 0
    stored = spark.read.parquet(staging).select("id", "received_at").collect()
    assert len(stored) == len({r["id"] for r in stored}) == len(FILES) + 1 and all(r["received_at"] for r in stored)


def test_many_small_files_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_TASK", 10, raising=False)
    folder, seen = write_files({f"a/{i}.json": b"{}" for i in range(60)}), tempfile.mkdtemp(prefix="seen-")

    def release(path):
        open(f"{seen}/{TaskContext.get().taskAttemptId()}", "a").close()
        os.remove(path)

    rows = stage_landed_files(spark, folder, tempfile.mkdtemp(prefix="staging-") + "/t", release).collect()
    assert len({r["object_name"] for r in rows}) == len(rows) == 60 and not any(r["source_left"] for r in rows)
    assert len(os.listdir(seen)) > 3


def test_files_stay_without_a_way_to_release_them(spark):
    folder = write_files({"a/x.json": b"{}"})
    rows = stage_landed_files(spark, folder, tempfile.mkdtemp(prefix="staging-") + "/t").collect()
    assert [r["source_left"] for r in rows] == [True] and os.path.exists(f"{folder}/a/x.json")
    assert stage_landed_files(spark, tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="staging-") + "/t").count() == 0


def plain_log(times, waiting, threshold=10):
    log, cycles = [], 0
    for hour, staged in sorted(Counter(t.replace(minute=0, second=0, microsecond=0) for t in times).items()):
        waiting += staged
        due = waiting >= threshold
        cycles += due
        log.append((hour, staged, waiting, "cycle" if due else "buffered", cycles if due else None, waiting if due else 0))
        waiting = 0 if due else waiting
    return log


def utc(row):
    return (row[0].astimezone(dt.timezone.utc).replace(tzinfo=None), *row[1:])


def test_gate_log_does_not_depend_on_how_the_stream_is_cut(spark):
    r = random.Random(2)
    start = dt.datetime(2026, 3, 28, 20)
    times = [start + dt.timedelta(minutes=r.randrange(60 * 40)) for _ in range(180)]
    want = plain_log(times, 4)
    assert {row[3] for row in want} == {"cycle", "buffered"}
    for parts in (1, 7):
        root = tempfile.mkdtemp(prefix="gate-")
        r.shuffle(times)
        for i in range(parts):  # each file arrives while the stream is down, and it goes on from its checkpoint
            spark.createDataFrame([(t,) for t in times[i::parts]], "updated_at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{root}/in")
            stream = runner.folder_stream(spark, f"{root}/in", "updated_at timestamp_ntz")
            runner.run_to_end(gate.start_gate_log(stream, 4, f"{root}/log", f"{root}/checkpoint"))
        assert [utc(x) for x in spark.read.parquet(f"{root}/log").orderBy("batch").collect()] == want


def test_gate_leaves_counting_to_many_tasks(spark):
    def task_as_count(batches):
        for batch in batches:
            yield batch.assign(staged=TaskContext.get().taskAttemptId())

    hours = spark.range(0, 8, 1, 8).selectExpr("timestamp_seconds(id * 3600) AS batch").mapInPandas(task_as_count, "batch timestamp, staged bigint")
    log = gate.gate_decisions(hours, 0).orderBy("batch").collect()
    assert len(log) == len({r["staged"] for r in log}) == 8


def test_gate_log_of_landed_objects(spark, sf_small):
    waiting = sum(r["status"] == "pending" for r in B.table(sf_small, "staging"))
    times = [r["updated_at"] for r in B.table(sf_small, "objects")]
    assert [utc(x) for x in jobs.stream_threshold_gate(spark, sf_small).orderBy("batch").collect()] == plain_log(times, waiting)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_retries_equal_plain_python(request, spark, folder):
    folder = request.getfixturevalue(folder)
    latest = {}
    for r in B.table(folder, "outcomes"):
        latest.setdefault(r["id"], []).append(r)
    entity_of = {"order": "orders", "user-signup": "users", "feedback": "feedback", "inventory-count": "inventory-count",
                 "evolve-order": "orders", "evolve-user": "users", "evolve-feedback": "feedback"}
    ints = {"orders": ("quantity", "price_cents"), "users": ("age",), "feedback": ("rating",)}
    want = []
    for r in B.table(folder, "staging"):
        log = latest.get(r["id"], [])
        log = [o for o in log if o["settled_at"] == max(x["settled_at"] for x in log) and o["status"] == "rejected"]
        if log:
            fields = B.obj(r["raw_payload"])
            entity = entity_of.get(B.stem(r["object_name"])) if fields and "_raw" not in fields else None
            texts = [B.text(fields, k) for k in ints.get(entity, ())]
            reason = "unrouted" if entity is None else "bad_cast" if any(t not in (None, "") and B.int_of(t)[0] is None for t in texts) else None
            previous = min((o["reason"] for o in log if o["reason"] is not None), default=None)
            want.append((r["id"], previous, entity, "rejected" if reason else "accepted", reason))
    assert B.multiset(map(tuple, jobs.retry_rejected(spark, folder).collect())) == B.multiset(want)


def test_second_retry_takes_only_what_is_still_rejected(spark):
    staged = [(1, "order", {"customer": "C", "item": "I"}), (2, "order", {"customer_email": "a@x.test", "quantity": "two"}), (3, "note", {}), (4, "order", {"item": "J"})]
    staging = spark.createDataFrame([(i, f"a/{stem}-{i}.json", json.dumps(p)) for i, stem, p in staged], "id long, object_name string, raw_payload string")
    state = CycleState(tempfile.mkdtemp(prefix="retry-"))
    late = dt.datetime(2999, 1, 1)
    log = [(i, "old", "rejected", "unrouted", late) for i in (1, 2, 3)] + [(4, "old", "rejected", "unrouted", late), (4, "new", "accepted", None, late + dt.timedelta(1))]
    storage.overwrite(spark.createDataFrame(log, "id long, cycle_id string, status string, reason string, settled_at timestamp_ntz"), state.outcomes)
    first = {r["id"]: r["status"] for r in retry_rejected(staging, S.rule_set("plan"), state, "r1").collect()}
    assert first == {1: "accepted", 2: "rejected", 3: "rejected"}
    second = {r["id"]: (r["previous_reason"], r["reason"]) for r in retry_rejected(staging, S.rule_set("plan"), state, "r2").collect()}
    assert second == {2: ("bad_cast", "bad_cast"), 3: ("unrouted", "unrouted")}
    assert [r["source_id"] for r in spark.read.parquet(state.entity("orders")).collect()] == [1]
    assert spark.read.parquet(state.outcomes).count() == len(log) + 3 + 2
