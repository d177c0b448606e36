"""Jobs that write: replays add nothing, every claimed row gets one outcome; schema evolution and reports."""

from __future__ import annotations

import json
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from driftway import jobs
from driftway import specs as S
from driftway.operators import evolution, routing
from driftway.plans import cycle, refresh, storage
from driftway.sources.tables import read_prod_tables, read_table
from tests import brute as B


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_run_cycle_settles_each_claimed_row_once_and_replays_to_nothing(spark, sf_medium):
    stg = read_table(spark, sf_medium, "staging")
    state = cycle.CycleState(tempfile.mkdtemp(prefix="cycle-test-"))
    pending = stg.where(F.col("status") == "pending").select("id")
    first = rows(cycle.run_cycle(stg, pending, S.rule_set("plan"), state, "abcd0001"))
    sizes = {e: spark.read.parquet(state.entity(e)).count() for e in S.ENTITIES}
    again = rows(cycle.run_cycle(stg, pending, S.rule_set("plan"), state, "abcd0001"))
    assert sorted(first) == sorted(again)
    assert {e: spark.read.parquet(state.entity(e)).count() for e in S.ENTITIES} == sizes
    assert spark.read.parquet(state.outcomes).count() == len(first)

    want = []
    for r in B.table(sf_medium, "staging"):
        if r["status"] == "pending":
            status, reason, entities = B.settle(B.obj(r["raw_payload"]))
            want.append((r["id"], status, reason, tuple(entities)))
    assert B.multiset((i, s, r, tuple(e)) for i, s, r, e in first) == B.multiset(want)
    loaded = Counter(e for *_, es in want for e in es)
    assert sizes == {e: loaded[e] for e in S.ENTITIES}


def test_insert_if_absent_twice_gives_the_same_table(spark, sf_medium):
    first = jobs.insert_if_absent(spark, sf_medium)
    prod = read_table(spark, sf_medium, "prod_orders")
    plan = routing.entity_rows(read_table(spark, sf_medium, "staging"), S.PLAN_ORDERS)
    present = {r[0] for r in prod.select("source_id").collect()}
    expected = prod.count() + sum(1 for r in plan.select("source_id").collect() if r[0] not in present)
    assert first.count() == expected
    path = tempfile.mkdtemp(prefix="insert-test-") + "/t"
    storage.overwrite(first, path)
    again = storage.append_absent(plan, path, ("source_id",))
    assert again.count() == expected


def test_rebuild_model_tables_is_repeatable(spark, sf_medium):
    stg = read_table(spark, sf_medium, "staging")
    root = tempfile.mkdtemp(prefix="rebuild-test-")
    a = {r["entity"]: r["rows"] for r in refresh.rebuild_tables(stg, S.rule_set("model"), root).collect()}
    b = {r["entity"]: r["rows"] for r in refresh.rebuild_tables(stg, S.rule_set("model"), root).collect()}
    assert a == b
    for spec in S.rule_set("model"):
        assert a[spec.entity] == routing.entity_rows(stg, spec).count()
    quarantined = spark.read.parquet(f"{root}/_quarantine")
    assert quarantined.where(F.col("reason") != "bad_cast").count() == 0


def test_promote_tables_publishes_every_candidate(spark, sf_medium):
    got = {r["entity"]: (r["source"], r["rows"]) for r in jobs.promote_tables(spark, sf_medium).collect()}
    stg = read_table(spark, sf_medium, "staging")
    for spec in S.rule_set("plan"):
        assert got[spec.entity] == ("candidate", routing.entity_rows(stg, spec).count())
    assert spark.table("prod_orders").count() == got["orders"][1]


def test_promote_without_candidates_changes_nothing(spark, sf_small):
    previous = {"orders": f"{sf_small}/prod_orders.parquet"}
    out = refresh.promote(spark, {}, previous, tempfile.mkdtemp(prefix="promote-test-"), "v1")
    assert out.count() == 0


def _infer(k, vals):
    nn = [v for v in vals if v is not None]
    if "date" in k or "time" in k or k.endswith("_at") or k == "signed_up" or not nn:
        return "string"
    if all(isinstance(v, int) and not isinstance(v, bool) for v in nn):
        return "int" if all(-(2**31) <= v < 2**31 for v in nn) else "bigint"
    if all(isinstance(v, (list, dict)) for v in nn):
        return "json"
    return "string"


def test_evolve_schema_and_drift(spark, sf_medium):
    import re

    values, nonnull = defaultdict(list), Counter()
    for r in B.table(sf_medium, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None or not B.plan_takes(o, "users"):
            continue
        for k, v in o.items():
            values[k].append(v)
            nonnull[k] += v is not None
    reserved = {"select", "from", "where", "group", "order", "by", "table", "user", "limit", "join", "and", "or",
                "not", "null", "timestamp", "source_id", "source_object"}
    names = {}
    bases = defaultdict(list)
    for k in sorted(values):
        b = re.sub(r"[^a-z0-9_]+", "_", k.lower()).strip("_")
        b = "c_" + b if b == "" or b[0].isdigit() else b
        bases[b + "_" if b in reserved else b].append(k)
    for b, ks in bases.items():
        for i, k in enumerate(ks):
            names[b if i == 0 else f"{b}_{i + 1}"] = k
    prod = read_table(spark, sf_medium, "prod_users")
    prod_cols = [(f.name, f.dataType.simpleString()) for f in prod.schema.fields]
    want, drift = [], []
    for name, old in prod_cols:
        new = old
        if name in names:
            t = _infer(names[name], values[names[name]])
            if t != old:
                new = "bigint" if old in ("int", "bigint") and t in ("int", "bigint") else "string"
            if new != old:
                drift.append((name, "type_change", old, new, nonnull[names[name]]))
        want.append((name, new, "prod"))
    for name in sorted(n for n in names if n not in dict(prod_cols)):
        t = _infer(names[name], values[names[name]])
        want.append((name, t, "new"))
        drift.append((name, "new_column", None, t, nonnull[names[name]]))
    got = rows(jobs.evolve_schema(spark, sf_medium).orderBy("position"))
    assert [g[0] for g in got] == list(range(1, len(want) + 1))
    assert [g[1:] for g in got] == want
    assert B.multiset(rows(jobs.schema_drift(spark, sf_medium))) == B.multiset(drift)


def test_backfill_keeps_every_prod_row(spark, sf_medium):
    got = jobs.backfill(spark, sf_medium)
    prod = read_table(spark, sf_medium, "prod_users")
    stg = read_table(spark, sf_medium, "staging").where(F.col("status") == "processing")
    new = routing.entity_rows(stg, S.MODEL_USERS)
    assert got.count() == prod.count() + new.count()
    assert got.columns == S.MODEL_USERS.columns
    conformed = evolution.conform_table(prod, S.MODEL_USERS)
    assert conformed.subtract(got).count() == 0


def test_data_dictionary_counts(spark, sf_medium):
    got = {(r["rule_id"], r["column_name"]): (r["rows"], r["nulls"]) for r in jobs.data_dictionary(spark, sf_medium).collect()}
    stg = read_table(spark, sf_medium, "staging")
    for spec in S.rule_set("plan"):
        table = routing.entity_rows(stg, spec)
        n = table.count()
        for c in spec.columns:
            assert got[(spec.rule_id, c)] == (n, table.where(F.col(c).isNull()).count())


def test_approximations_hold_their_bounds(spark, sf_medium):
    distinct, counts = defaultdict(set), Counter()
    for r in B.table(sf_medium, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        for k in o:
            t = B.text(o, k)
            if t is not None:
                distinct[k].add(t)
                counts[k] += 1
    got = {r["key"]: (r["rows"], r["distinct_values"]) for r in jobs.approx_distinct_values(spark, sf_medium).collect()}
    assert set(got) == set(counts)
    for k, (n, d) in got.items():
        assert n == counts[k]
        assert abs(d - len(distinct[k])) <= 0.1 * len(distinct[k])

    sizes = defaultdict(list)
    for r in B.table(sf_medium, "staging"):
        if r["raw_payload"] is not None:
            sizes[B.stem(r["object_name"])].append(len(r["raw_payload"]))
    for r in jobs.payload_size_quantiles(spark, sf_medium).collect():
        xs = sorted(sizes[r["stem"]])
        assert r["rows"] == len(xs) and r["max"] == xs[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_top_identities_and_classifier(spark, sf_medium):
    counts = Counter()
    for r in B.table(sf_medium, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        for k in ("customer_email", "email_address", "email", "user"):
            v = o.get(k)
            if isinstance(v, str) and v.strip():
                counts[v.strip().lower()] += 1
                break
    got = rows(jobs.top_identities(spark, sf_medium))
    assert len(got) == 20
    for email, n in got:
        assert counts[email] == n
    assert got[0][1] == counts.most_common(1)[0][1]

    scored = jobs.classify_entities(spark, sf_medium)
    held = scored.where(F.col("id") % 5 == 0)
    acc = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.95
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_config_specs_match_built_in_rules(spark, sf_small):
    cfg = S.specs_from_tables(read_table(spark, sf_small, "entity_rules"), read_table(spark, sf_small, "field_specs"))
    for specs in S.RULE_SETS.values():
        for s in specs:
            assert cfg[s.rule_id] == s


def test_sql_over_registered_tables(spark, sf_small):
    from driftway.plans.sql import run_sql

    out = run_sql(spark, "SELECT count(*) AS n FROM prod_users", read_prod_tables(spark, sf_small) and
                  {"prod_users": read_table(spark, sf_small, "prod_users")})
    assert out.first()["n"] == read_table(spark, sf_small, "prod_users").count()
    assert json.loads(jobs.run_sql(spark, sf_small).toJSON().first())["entity"] in S.ENTITIES


def test_promote_carries_tables_without_a_candidate(spark, sf_small):
    stg = read_table(spark, sf_small, "staging")
    root = tempfile.mkdtemp(prefix="promote-carry-")
    previous = {e: f"{sf_small}/prod_{e}.parquet" for e in S.ENTITIES}
    out = refresh.promote(spark, {"orders": routing.entity_rows(stg, S.PLAN_ORDERS)}, previous, root, "v1")
    got = {r["entity"]: (r["source"], r["rows"]) for r in out.collect()}
    assert got["orders"] == ("candidate", routing.entity_rows(stg, S.PLAN_ORDERS).count())
    assert got["users"] == ("carried", read_table(spark, sf_small, "prod_users").count())
    assert refresh.current_tables(spark, f"{root}/manifest")["users"] == previous["users"]
    # The previous orders table stays readable after promotion.
    assert spark.read.parquet(previous["orders"]).count() == read_table(spark, sf_small, "prod_orders").count()
