"""Property tests: random payloads, routed by Spark and by plain Python, give the same tables.

Every payload here is generated and made up for the test.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftway import specs as S
from driftway.operators import routing
from tests import brute as B

KEYS = ["email", "email_address", "user", "name", "full_name", "plan", "customer_email", "customer", "item", "items",
        "quantity", "price_cents", "rating", "score", "comment", "feedback", "age", "tags", "signed_up", "ordered_at",
        "order_date", "bin.location", "weird key", "_raw"]
SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["", " ", "a@x.test", "  B@X.test ", " 42", "3.0", "-7", "+5", "many", "2147483648", "é ü"]),
    st.text(max_size=8),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), SCALARS, max_size=2))
PAYLOADS = st.one_of(
    st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=6).map(json.dumps),
    st.sampled_from(["null", "[1, 2]", "5", '"text"', "{}"]),
    st.none(),
)
ROWS = st.lists(st.tuples(st.sampled_from(["pending", "processing", "accepted", "rejected"]), PAYLOADS),
                min_size=1, max_size=60)


def expected_value(spec: S.EntitySpec, f: S.FieldSpec, o: dict, row_id: int, name: str):
    if f.is_lineage:
        return row_id if f.name == "source_id" else name
    if f.data_type == "json":
        v = o.get(f.source_keys[0]) if o else None
        return None if v is None else json.dumps(v, sort_keys=True)
    texts = [B.text(o, k) for k in f.source_keys]
    mode = spec.blank_mode if f.source_keys == spec.identity_keys else ("skip" if len(texts) > 1 else "keep")
    if mode == "skip":
        value = next((t for t in texts if t not in (None, "")), None)
    else:
        value = next((t for t in texts if t is not None), None)
        if mode in ("win", "null") and value == "":
            value = None
    if f.data_type == "int":
        return B.int_of(value)[0]
    return None if f.blank_to_null and value == "" else value


def expected_rows(spec: S.EntitySpec, rows):
    out = []
    for i, (status, raw, name) in enumerate(rows):
        o = B.obj(raw)
        if status not in spec.statuses or o is None or not any(k in o for k in spec.any_keys):
            continue
        values = {f.name: expected_value(spec, f, o, i, name) for f in spec.fields}
        ident = spec.identity_field
        if spec.require_identity and values[ident.name] is None:
            continue
        if any(B.int_of(expected_text(spec, f, o))[1] for f in spec.int_fields):
            continue
        out.append(tuple(canonical(values[c]) for c in spec.columns))
    return sorted(out, key=repr)


def expected_text(spec, f, o):
    texts = [B.text(o, k) for k in f.source_keys]
    return next((t for t in texts if t is not None), None)


def canonical(v):
    """Nested values held as text compare as JSON: escapes of non-BMP characters may differ."""
    if isinstance(v, str) and v[:1] in ("[", "{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalised(spec, df):
    json_cols = {f.name for f in spec.json_fields}
    out = []
    for r in df.collect():
        out.append(tuple(json.dumps(json.loads(v), sort_keys=True) if c in json_cols and v is not None else canonical(v)
                         for c, v in zip(spec.columns, r)))
    return sorted(out, key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_entity_tables_match_plain_python(spark, rows):
    named = [(status, raw, f"d/{i}.json") for i, (status, raw) in enumerate(rows)]
    staging = spark.createDataFrame(
        [(i, name, status, raw) for i, (status, raw, name) in enumerate(named)],
        "id long, object_name string, status string, raw_payload string",
    )
    for spec in S.RULE_SETS["plan"] + S.RULE_SETS["model"]:
        assert normalised(spec, routing.entity_rows(staging, spec)) == expected_rows(spec, named), spec.rule_id


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_routing_does_not_depend_on_partitioning(spark, rows):
    staging = spark.createDataFrame(
        [(i, f"d/{i}.json", status, raw) for i, (status, raw) in enumerate(rows)],
        "id long, object_name string, status string, raw_payload string",
    )
    one = sorted(map(tuple, routing.route_entities(staging.repartition(1), S.rule_set("plan")).collect()), key=repr)
    many = sorted(map(tuple, routing.route_entities(staging.repartition(7), S.rule_set("plan")).collect()), key=repr)
    assert one == many
