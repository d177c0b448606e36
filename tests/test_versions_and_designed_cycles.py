"""Published versions, and cycles that design their own tables. All payloads are made up for the tests."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict

import pytest

from driftway import jobs
from driftway import specs as S
from driftway.plans.designed_cycle import DesignedTables
from tests import brute as B

STAGED = "id long, object_name string, raw_payload string"


def staged(spark, payloads, first=0):
    return spark.createDataFrame([(first + i, f"a/{stem}-{i}.json", json.dumps(p)) for i, (stem, p) in enumerate(payloads)], STAGED)


def report(df):
    return {r["entity"]: tuple(r)[1:] for r in df.collect()}


FIRST = [("order", {"customer_email": "a@x.test", "quantity": 1, "gift": True}), ("order", {"customer_email": "b@x.test", "quantity": "many"}),
         ("user-signup", {"email": "a@x.test", "plan": "pro", "seats": 3}), ("inventory-count", {"sku": "S", "on_hand": 5}), ("inventory-count", {"sku": "T"}),
         ("note", {}), ("note", [1]), ("order", {"_raw": "text"})]
SECOND = [("evolve-order", {"customer_email": "c@x.test", "Quantity": 7, "gift": "wrapped"}), ("evolve-user", {"email": "d@x.test", "plan": "pro", "seats": "a few"}),
          ("evolve-user", {"email": "e@x.test", "plan": "pro", "seats": 4, "seats ": 9})]


def test_second_cycle_builds_on_the_first(spark):
    tables = DesignedTables(spark, tempfile.mkdtemp(prefix="designed-"))
    first = report(tables.run_cycle(staged(spark, FIRST), S.rule_set("plan"), "one"))
    assert first == {"orders": (["gift"], 0, 1, 1), "users": (["seats"], 0, 1, 0), "feedback": ([], 0, 0, 0),
                     "inventory-count": (["on_hand", "sku"], 0, 2, 0), None: ([], 0, 0, 3)}
    second = report(tables.run_cycle(staged(spark, SECOND, 100), S.rule_set("plan"), "two"))
    assert second == {"orders": (["quantity_2"], 1, 1, 0), "users": (["seats_2"], 1, 1, 1), "feedback": ([], 0, 0, 0), "inventory-count": ([], 2, 0, 0), None: ([], 0, 0, 0)}
    orders = {r["source_id"]: r for r in tables.table("orders").collect()}
    assert {i: (r["quantity"], r["gift"], r["quantity_2"]) for i, r in orders.items()} == {0: (1, "true", None), 100: (None, "wrapped", 7)}
    assert {r["seats"] for r in tables.table("users").collect()} == {3, 4}
    assert "quantity_2" not in tables.table("orders", version=1).columns and tables.table("orders", version=1).count() == 1
    outcomes = {r["id"]: (r["status"], r["reason"]) for r in spark.read.parquet(tables.state.outcomes).collect()}
    assert len(outcomes) == len(FIRST) + len(SECOND)
    assert outcomes[1] == outcomes[101] == ("rejected", "bad_cast") and outcomes[5] == ("rejected", "unrouted") and outcomes[0] == ("accepted", None)
    assert {tuple(r) for r in spark.read.parquet(tables.state.cycles).collect()} == {("one", "done", 8), ("two", "done", 3)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_bootstrap_cycles_equals_plain_python(request, spark, folder):
    folder = request.getfixturevalue(folder)
    entity_of = {"order": "orders", "user-signup": "users", "feedback": "feedback", "inventory-count": "inventory-count"}
    entity_of |= {"evolve-order": "orders", "evolve-user": "users", "evolve-feedback": "feedback"}
    ints = {"orders": ("quantity", "price_cents"), "users": ("age",), "feedback": ("rating",), "inventory-count": ()}
    want, claimed, keys = defaultdict(lambda: [0, 0]), defaultdict(int), defaultdict(set)
    for r in B.table(folder, "staging"):
        stem = B.stem(r["object_name"])
        cycle = 2 if stem.startswith("evolve-") else 1
        fields = B.obj(r["raw_payload"])
        entity = entity_of.get(stem) if fields and "_raw" not in fields else None
        claimed[cycle] += 1
        bad = entity is None or any(B.text(fields, k) not in (None, "") and B.int_of(B.text(fields, k))[0] is None for k in ints[entity])
        want[cycle, entity][bad] += 1
        if entity:
            keys[cycle, entity] |= set(fields)
    got = {(r["cycle"], r["entity"]): r for r in jobs.bootstrap_cycles(spark, folder).collect()}
    for key in got.keys() | want.keys():
        assert [got[key]["loaded"], got[key]["rejected"]] == want[key], key
    for cycle in (1, 2):
        assert sum(r["loaded"] + r["rejected"] for (c, _), r in got.items() if c == cycle) == claimed[cycle]
    known = {s.entity: {k for f in s.fields for k in f.source_keys} for s in S.rule_set("plan")}
    for entity in ints:
        assert got[2, entity]["backfilled"] == got[1, entity]["loaded"] and got[1, entity]["backfilled"] == 0
        old = known.get(entity, set())
        assert len(got[1, entity]["new_columns"]) == len(keys[1, entity] - old)
        assert len(got[2, entity]["new_columns"]) == len(keys[2, entity] - keys[1, entity] - old)


def test_published_versions(spark, sf_small):
    counts = lambda tables: tuple(tables[e].count() for e in S.ENTITIES)
    prod = counts({e: spark.read.parquet(f"{sf_small}/prod_{e}.parquet") for e in S.ENTITIES})
    plan = counts({e: getattr(jobs, f"plan_{e}")(spark, sf_small) for e in S.ENTITIES})
    model = counts({e: getattr(jobs, f"model_{e}")(spark, sf_small) for e in S.ENTITIES})
    got = [tuple(r) for r in jobs.publish_versions(spark, sf_small).orderBy("attempt").collect()]
    assert got == [(1, 1, "published", 2, *plan), (2, 1, "refused", 2, *plan), (3, 2, "published", 3, *model), (4, 3, "published", 4, *prod)]
