"""Jobs checked against plain-Python versions over whole tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from driftway import jobs
from tests import brute as B

FOLDERS = ["sf_medium", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_route_entities(spark, folder):
    want = []
    for r in B.table(folder, "staging"):
        if r["status"] not in ("pending", "processing"):
            continue
        o = B.obj(r["raw_payload"])
        taken = [e for e in ("orders", "users", "feedback") if B.plan_takes(o, e)]
        want += [(r["id"], e) for e in taken] or [(r["id"], None)]
    assert B.multiset(rows(jobs.route_entities(spark, folder))) == B.multiset(want)


def test_rule_set_diff(spark, folder):
    want = []
    for r in B.table(folder, "staging"):
        if r["status"] not in ("pending", "processing"):
            continue
        o = B.obj(r["raw_payload"])
        for e in ("orders", "users", "feedback"):
            a, b = B.plan_takes(o, e), B.model_takes(o, e)
            if a != b:
                want.append((r["id"], e, a, b))
    assert B.multiset(rows(jobs.rule_set_diff(spark, folder))) == B.multiset(want)


def test_settle_and_quarantine(spark, folder):
    staging = B.table(folder, "staging")
    settle_want, quarantine_want = [], []
    for r in staging:
        o = B.obj(r["raw_payload"])
        status, reason, _ = B.settle(o)
        if r["status"] == "processing":
            settle_want.append((r["id"], status, reason))
        if r["status"] in ("pending", "processing") and reason:
            quarantine_want.append((r["id"], r["object_name"], reason))
    assert B.multiset(rows(jobs.settle_cycle(spark, folder))) == B.multiset(settle_want)
    assert B.multiset(rows(jobs.quarantine_bad_rows(spark, folder))) == B.multiset(quarantine_want)


def test_audit_casts(spark, folder):
    want = []
    for r in B.table(folder, "staging"):
        if r["status"] not in ("pending", "processing"):
            continue
        o = B.obj(r["raw_payload"])
        for e, (_, _, _, ints) in B.PLAN.items():
            if not B.plan_takes(o, e):
                continue
            for k in ints:
                t = B.text(o, k)
                if B.int_of(t)[1]:
                    want.append((r["id"], e, k, t))
    assert B.multiset(rows(jobs.audit_casts(spark, folder))) == B.multiset(want)


def test_identity_activity(spark, folder):
    counts = defaultdict(Counter)
    for r in B.table(folder, "staging"):
        if r["status"] not in ("pending", "processing"):
            continue
        o = B.obj(r["raw_payload"])
        for e in ("orders", "users", "feedback"):
            if B.plan_takes(o, e) and not B.plan_bad(o, e):
                addr = B.plan_identity(o, e).strip().lower()
                if addr:
                    counts[addr][e] += 1
    want = [(a, c["orders"], c["users"], c["feedback"]) for a, c in counts.items()]
    assert B.multiset(rows(jobs.identity_activity(spark, folder))) == B.multiset(want)


def test_json_timestamp(spark, folder):
    keys = ("signed_up", "signup_date", "ordered_at", "order_date", "submitted_at", "timestamp", "counted_at",
            "trial_ends", "requested_ship_date")
    want = []
    for r in B.table(folder, "staging"):
        o = B.obj(r["raw_payload"])
        for k in keys:
            t = B.text(o, k)
            if t is not None:
                want.append((r["id"], k, t, B.parse_ts(t)))
    assert B.multiset(rows(jobs.json_timestamp(spark, folder))) == B.multiset(want)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_profile_infer_and_name(spark, folder):
    kinds = defaultdict(Counter)
    values = defaultdict(list)
    keys = set()
    for r in B.table(folder, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        s = B.stem(r["object_name"])
        for k, v in o.items():
            kinds[(s, k)][_kind(v)] += 1
            values[(s, k)].append(v)
            keys.add(k)
    order = ("string", "integer", "decimal", "boolean", "null", "array", "object")
    want = [(s, k, sum(c.values()), *[c[x] for x in order]) for (s, k), c in kinds.items()]
    assert B.multiset(rows(jobs.profile_keys(spark, folder))) == B.multiset(want)

    def infer(k, vals):
        nn = [v for v in vals if v is not None]
        if "date" in k or "time" in k or k.endswith("_at") or k == "signed_up" or not nn:
            return "string"
        if all(isinstance(v, int) and not isinstance(v, bool) for v in nn):
            return "int" if all(-(2**31) <= v < 2**31 for v in nn) else "bigint"
        if all(isinstance(v, (list, dict)) for v in nn):
            return "json"
        return "string"

    want_types = [(s, k, infer(k, v)) for (s, k), v in values.items()]
    assert B.multiset(rows(jobs.infer_types(spark, folder))) == B.multiset(want_types)

    import re

    reserved = {"select", "from", "where", "group", "order", "by", "table", "user", "limit", "join", "and", "or",
                "not", "null", "timestamp", "source_id", "source_object"}
    bases = defaultdict(list)
    for k in sorted(keys):
        b = re.sub(r"[^a-z0-9_]+", "_", k.lower()).strip("_")
        if b == "" or b[0].isdigit():
            b = "c_" + b
        if b in reserved:
            b += "_"
        bases[b].append(k)
    want_names = [(k, b if i == 0 else f"{b}_{i + 1}") for b, ks in bases.items() for i, k in enumerate(ks)]
    got_names = rows(jobs.name_columns(spark, folder))
    assert B.multiset(got_names) == B.multiset(want_names)
    assert len({n for _, n in got_names}) == len(got_names)


def test_lifecycle_views(spark, folder):
    staging = B.table(folder, "staging")
    claims, outcomes = B.table(folder, "claims"), B.table(folder, "outcomes")
    ids = {r["id"] for r in staging}
    latest_o = {}
    for o in outcomes:
        key = (o["settled_at"], o["status"] == "rejected")
        if o["id"] not in latest_o or key > latest_o[o["id"]][0]:
            latest_o[o["id"]] = (key, o)
    latest_c = {}
    for c in claims:
        key = (c["claimed_at"], [-ord(ch) for ch in c["cycle_id"]])
        if c["id"] not in latest_c or key > latest_c[c["id"]][0]:
            latest_c[c["id"]] = (key, c)
    want = []
    for i in ids:
        if i in latest_o:
            o = latest_o[i][1]
            want.append((i, o["status"], o["cycle_id"], o["reason"]))
        elif i in latest_c:
            want.append((i, "processing", latest_c[i][1]["cycle_id"], None))
        else:
            want.append((i, "pending", None, None))
    assert B.multiset(rows(jobs.staging_status_view(spark, folder))) == B.multiset(want)

    logged = {c["id"] for c in claims} | {o["id"] for o in outcomes}
    assert B.multiset(rows(jobs.claim_pending(spark, folder))) == B.multiset(
        [(i, "c0ffee00") for i in ids if i not in logged])

    settled = {o["id"] for o in outcomes}
    want_rej = [(i, latest_c[i][1]["cycle_id"], "rejected", "load_failed") for i in latest_c if i in ids and i not in settled]
    assert B.multiset(rows(jobs.reject_unsettled(spark, folder))) == B.multiset(want_rej)

    rejected = {o["id"] for o in outcomes if o["status"] == "rejected"}
    want_mark = [(r["id"], "rejected" if r["id"] in rejected else r["status"]) for r in staging]
    assert B.multiset(rows(jobs.mark_rows(spark, folder))) == B.multiset(want_mark)

    accepted = {o["id"] for o in outcomes if o["status"] == "accepted"}
    want_drain = [(r["id"], r["object_name"], r["status"]) for r in staging if r["id"] not in accepted]
    assert B.multiset(rows(jobs.drain_accepted(spark, folder))) == B.multiset(want_drain)

    per = Counter()
    for _, o in latest_o.values():
        per[(o["cycle_id"], o["status"], o["reason"])] += 1
    totals = Counter()
    for (c, _, _), n in per.items():
        totals[c] += n
    want_report = [(c, s, r, n) for (c, s, r), n in per.items()] + [(c, None, None, n) for c, n in totals.items()]
    assert B.multiset(rows(jobs.classification_report(spark, folder))) == B.multiset(want_report)


def test_objects_and_notifications(spark, folder):
    objects = B.table(folder, "objects")
    got = {r[0]: r for r in rows(jobs.stage_objects_batch(spark, folder))}
    assert len(got) == len(objects)
    for o in objects:
        payload, is_raw = B.payload_of(o["content"])
        g = got[o["generation"]]
        assert (g[1], g[2], g[3], g[5]) == (o["bucket"], o["object_name"], "pending", is_raw)
        assert json.loads(g[4]) == payload

    want_invalid = [(o["generation"], o["bucket"], o["object_name"], B.validation(o["content"]))
                    for o in objects if B.validation(o["content"])]
    assert B.multiset(rows(jobs.validate_objects(spark, folder))) == B.multiset(want_invalid)

    notes = B.table(folder, "notifications")
    fin = []
    for n in notes:
        a = dict(n["message"]["attributes"] or {})
        if a.get("eventType") == "OBJECT_FINALIZE":
            fin.append((a.get("bucketId") or "", a.get("objectId") or "", "OBJECT_FINALIZE", n["message"]["messageId"] or "", a))
    assert B.multiset(rows(jobs.decode_notifications(spark, folder))) == B.multiset([f[:4] for f in fin])

    names = {(o["bucket"], o["object_name"]) for o in objects}
    by_id = {}
    for b, name, _, mid, a in fin:
        by_id.setdefault(mid, (b, name, a))
    want_stale = [(m, b, n) for m, (b, n, _) in by_id.items() if (b, n) not in names or n == ""]
    assert B.multiset(rows(jobs.stale_notifications(spark, folder))) == B.multiset(want_stale)

    versions = defaultdict(list)
    for o in objects:
        versions[(o["bucket"], o["object_name"])].append(o)
    want_latest = []
    for (b, n), vs in versions.items():
        newest = max(vs, key=lambda v: v["generation"])
        want_latest.append((b, n, newest["generation"], len(vs), newest["size"]))
    assert B.multiset(rows(jobs.latest_object_versions(spark, folder))) == B.multiset(want_latest)

    want_ingest = {}
    for m, (b, n, a) in by_id.items():
        vs = versions.get((b, n))
        if not vs or n == "":
            continue
        gens = {v["generation"]: v for v in vs}
        g = a.get("objectGeneration")
        v = gens.get(int(g)) if g and g.isdigit() and int(g) in gens else max(vs, key=lambda x: x["generation"])
        want_ingest[m] = (b, n, v["generation"], B.payload_of(v["content"])[0])
    got_ingest = rows(jobs.ingest_notifications(spark, folder))
    assert len(got_ingest) == len(want_ingest)
    for m, b, n, g, status, payload in got_ingest:
        wb, wn, wg, wp = want_ingest[m]
        assert (b, n, g, status) == (wb, wn, wg, "pending")
        assert json.loads(payload) == wp


def test_identity_clusters(spark, folder):
    keys = ("email", "email_address", "user", "customer_email", "customer")
    vertices, edges = set(), []
    for r in B.table(folder, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        addrs = sorted({v.strip().lower() for k in keys if isinstance(v := o.get(k), str) and v.strip()})
        vertices.update(addrs)
        edges += [(addrs[0], a) for a in addrs[1:]]
    comp = B.components(vertices, edges)
    want = [(v, c, n) for v, (c, n) in comp.items()]
    assert B.multiset(rows(jobs.identity_clusters(spark, folder))) == B.multiset(want)


def test_key_groups(spark, folder):
    sets = defaultdict(set)
    for r in B.table(folder, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        for k in o:
            sets[k].add(r["id"])
    keys = sorted(sets)
    edges = []
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter and inter * 10 >= 3 * len(sets[a] | sets[b]):
                edges.append((a, b))
    comp = B.components(keys, edges)
    want = [(k, c, n) for k, (c, n) in comp.items()]
    assert B.multiset(rows(jobs.key_groups(spark, folder))) == B.multiset(want)


def test_redelivered_payloads(spark, folder):
    groups = defaultdict(list)
    for r in B.table(folder, "staging"):
        groups[(r["bucket"], r["object_name"], r["raw_payload"])].append(r["id"])
    want = [(b, n, len(ids), min(ids), tuple(sorted(ids))) for (b, n, _), ids in groups.items() if len(ids) > 1]
    got = [(b, n, c, f, tuple(ids)) for b, n, c, f, ids in rows(jobs.redelivered_payloads(spark, folder))]
    assert B.multiset(got) == B.multiset(want)


def test_drift_by_day(spark, folder):
    from driftway import specs as S

    known = {k for s in S.rule_set("plan") for f in s.fields for k in f.source_keys} | {
        k for s in S.rule_set("plan") for k in s.any_keys}
    groups = defaultdict(lambda: [0, 0])
    for r in B.table(folder, "staging"):
        o = B.profiled(r["raw_payload"])
        if o is None:
            continue
        g = groups[(r["received_at"].date(), B.stem(r["object_name"]))]
        g[0] += 1
        g[1] += any(k not in known for k in o)
    want = [(d, s, n, k, k / n) for (d, s), (n, k) in groups.items()]
    assert B.multiset(rows(jobs.drift_by_day(spark, folder))) == B.multiset(want)
