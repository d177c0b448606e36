"""Small hand-built inputs for the expressions every job relies on, odd rows included.

All addresses, names and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from driftway import specs as S
from driftway.functions.names import column_base_name, object_stem
from driftway.functions.payload import coalesce_aliases, has_key, int_value, is_bad_int, json_text, payload_fields
from driftway.functions.timestamps import parse_timestamp
from driftway.operators import notifications, routing
from driftway.operators.staging import stage_objects, validate_objects


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_key_presence_and_text_truth_table(spark):
    df = one_col(spark, ['{}', '{"k":null}', '{"k":""}', '{"k":5}', '{"k":[1, {"b":2}]}', '[{"k":1}]', 'null', None])
    got = df.select(
        has_key(payload_fields("v"), "k").alias("has"), json_text(payload_fields("v"), "k").alias("text")
    ).collect()
    assert [(r.has, r.text) for r in got] == [
        (False, None), (True, None), (True, ""), (True, "5"), (True, '[1,{"b":2}]'), (False, None), (False, None),
        (False, None),
    ]


def test_numbers_keep_their_spelling(spark):
    values = ["7.0", "2.50", "1e5", "12345678901234567890", "true", "20748844.0", "1.2345678901234567e20", "0.0001",
              "1.5e-05", "-2.5e10", "1e16", "123456789.1", '"2.0748844E7"', "0.001", "-0.0"]
    df = one_col(spark, ['{"q": %s}' % v for v in values])
    texts = [r[0] for r in df.select(json_text(payload_fields("v"), "q")).collect()]
    # Python's json module is the yardstick: strings as is, other values as it writes them.
    expected = [x if isinstance(x, str) else json.dumps(x) for x in map(json.loads, values)]
    assert texts == expected


@pytest.mark.parametrize(
    "text,value,bad",
    [
        (None, None, False), ("", None, False), ("   ", None, False), ("3", 3, False), (" 42 ", 42, False),
        ("+5", 5, False), ("-2147483648", -2147483648, False), ("2147483647", 2147483647, False),
        ("2147483648", None, True), ("2.5", None, True), ("3.0", None, True), ("true", None, True),
        ("many", None, True), ("1e3", None, True), ("007", 7, False), ("- 5", None, True),
    ],
)
def test_int_casts(spark, text, value, bad):
    r = one_col(spark, [text]).select(int_value(F.col("v")).alias("i"), is_bad_int(F.col("v")).alias("b")).first()
    assert (r.i, r.b) == (value, bad)


def test_blank_modes(spark):
    df = spark.createDataFrame([("", "b@x.test"), (None, "b@x.test"), ("", None), ("a@x.test", "")], "a string, b string")
    out = df.select(*[coalesce_aliases([F.col("a"), F.col("b")], m).alias(m) for m in ("keep", "skip", "win")]).collect()
    assert [tuple(r) for r in out] == [
        ("", "b@x.test", None), ("b@x.test", "b@x.test", "b@x.test"), ("", None, None), ("a@x.test", "a@x.test", "a@x.test"),
    ]


def test_identity_rules_across_rule_sets(spark):
    rows = [
        (1, "a/user-1.json", "pending", '{"email": null}'),
        (2, "a/user-2.json", "pending", '{"email": "e@x.test", "email_address": "ea@x.test"}'),
        (3, "a/feedback-3.json", "pending", '{"user": "", "email": "f@x.test", "rating": 4}'),
        (4, "a/order-4.json", "pending", '{"customer_email": ""}'),
        (5, "a/order-5.json", "accepted", '{"customer_email": "c@x.test", "quantity": "many"}'),
        (6, "a/note-6.txt", "pending", '{"_raw": "email: x"}'),
        (7, "a/list-7.json", "pending", '[{"email": "l@x.test"}]'),
    ]
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")

    def table(spec):
        return {r["source_id"]: r.asDict() for r in routing.entity_rows(staging, spec).collect()}

    assert set(table(S.PLAN_USERS)) == {2, 3}
    assert table(S.PLAN_USERS)[2]["email"] == "ea@x.test"
    assert set(table(S.MODEL_USERS)) == {1, 2, 3}
    assert table(S.MODEL_USERS)[2]["email"] == "e@x.test" and table(S.MODEL_USERS)[1]["email"] is None
    assert table(S.PLAN_FEEDBACK)[3]["email"] == "f@x.test"
    assert table(S.MODEL_FEEDBACK)[3]["email"] is None
    assert table(S.PLAN_ORDERS)[4]["customer_email"] == ""
    assert table(S.MODEL_ORDERS)[4]["customer_email"] is None
    assert 5 not in table(S.MODEL_ORDERS)
    routes = {(r.id, r.entity) for r in routing.route_entities(staging, S.rule_set("plan")).collect()}
    assert (6, None) in routes and (7, None) in routes and (1, None) in routes


@pytest.mark.parametrize(
    "value,expected",
    [
        ("2026-01-05T10:00:00Z", dt.datetime(2026, 1, 5, 10)),
        ("2026-01-05T10:00:00.5+02:00", dt.datetime(2026, 1, 5, 8, 0, 0, 500000)),
        (" 2026-01-05 ", dt.datetime(2026, 1, 5)),
        ("January 5, 2026", dt.datetime(2026, 1, 5)),
        ("MARCH 22, 2026", dt.datetime(2026, 3, 22)),
        ("1767225600", dt.datetime(2026, 1, 1)),
        ("05/01/2026", None), ("2026", dt.datetime(1970, 1, 1, 0, 33, 46)), ("soon", None), ("2026-02-30", None),
    ],
)
def test_timestamps(spark, value, expected):
    assert one_col(spark, [value]).select(parse_timestamp(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "name,stem",
    [("2026/03/01/evolve-order-000042.json", "evolve-order"), ("a/note-7.txt", "note"), ("x/ORDER-1.JSON", "ORDER"),
     ("plain", "plain"), ("a/b.c/inventory-count-12.json", "inventory-count"), ("a/v2-final.json", "v2-final")],
)
def test_object_stems(spark, name, stem):
    assert one_col(spark, [name]).select(object_stem(F.col("v"))).first()[0] == stem


@pytest.mark.parametrize(
    "key,base",
    [("Email Address", "email_address"), ("bin.location", "bin_location"), ("user", "user_"), ("9lives", "c_9lives"),
     ("__", "c_"), ("Ünïcode", "n_code"), ("timestamp", "timestamp_"), ("source_id", "source_id_")],
)
def test_column_base_names(spark, key, base):
    assert one_col(spark, [key]).select(column_base_name(F.col("v"))).first()[0] == base


BOM8 = b"\xef\xbb\xbf"


@pytest.mark.parametrize(
    "content,payload,is_raw,reason",
    [
        (b'{"a": 1}', {"a": 1}, False, None),
        (BOM8 + b'{"a": 1}', {"a": 1}, False, None),
        ('{"a": "é"}'.encode("utf-16"), {"a": "é"}, False, None),
        ('{"a": "é"}'.encode("utf-32"), {"a": "é"}, False, None),
        (b'{"a": 1, "a": 2}', {"a": 2}, False, None),
        (b"[1, 2]", [1, 2], False, "not_object"),
        (b"5", 5, False, "not_object"),
        (b"null", None, False, "not_object"),
        (b"", {"_raw": ""}, True, "empty"),
        (b"12 monkeys", {"_raw": "12 monkeys"}, True, "not_json"),
        (b'{"a": 1}{"b": 2}', {"_raw": '{"a": 1}{"b": 2}'}, True, "not_json"),
        (b'{"a": 1} trailing', {"_raw": '{"a": 1} trailing'}, True, "not_json"),
        (b"{'a': 1}", {"_raw": "{'a': 1}"}, True, "not_json"),
        (b'{"a": NaN}', {"_raw": '{"a": NaN}'}, True, "not_json"),
        (b"ok \xff\xfe bytes", {"_raw": "ok �� bytes"}, True, "not_text"),
    ],
)
def test_object_payloads(spark, content, payload, is_raw, reason):
    objects = spark.createDataFrame([(1, "b", "o.json", bytearray(content))],
                                    "generation long, bucket string, object_name string, content binary")
    staged = stage_objects(objects).first()
    assert json.loads(staged.raw_payload) == payload
    assert staged.is_raw == is_raw
    found = validate_objects(objects).collect()
    assert (found[0].reason if found else None) == reason


def test_notification_decoding(spark):
    # Made-up envelopes: a finalize, a redelivery, other event types, missing attributes.
    rows = [
        (("", {"eventType": "OBJECT_FINALIZE", "bucketId": "b", "objectId": "o1", "objectGeneration": "2"}, "m1", "t"), "s"),
        (("", {"eventType": "OBJECT_FINALIZE", "bucketId": "b", "objectId": "o1", "objectGeneration": "2"}, "m1", "t"), "s"),
        (("", {"eventType": "object_finalize", "bucketId": "b", "objectId": "o2"}, "m2", "t"), "s"),
        (("", {"eventType": "OBJECT_DELETE", "bucketId": "b", "objectId": "o1"}, "m3", "t"), "s"),
        (("", {"bucketId": "b", "objectId": "o1"}, "m4", "t"), "s"),
        (("", {"eventType": "OBJECT_FINALIZE", "bucketId": "b"}, None, "t"), "s"),
        (("", {"eventType": "OBJECT_FINALIZE", "bucketId": "b", "objectId": "gone"}, "m6", "t"), "s"),
    ]
    schema = "message struct<data:string, attributes:map<string,string>, messageId:string, publishTime:string>, subscription string"
    notes = spark.createDataFrame(rows, schema)
    decoded = sorted(tuple(r) for r in notifications.decode_notifications(notes).collect())
    assert decoded == sorted([("b", "o1", "OBJECT_FINALIZE", "m1"), ("b", "o1", "OBJECT_FINALIZE", "m1"),
                              ("b", "", "OBJECT_FINALIZE", ""), ("b", "gone", "OBJECT_FINALIZE", "m6")])
    objects = spark.createDataFrame(
        [(1, "b", "o1", 10, bytearray(b'{"v": 1}')), (2, "b", "o1", 12, bytearray(b'{"v": 2}'))],
        "generation long, bucket string, object_name string, size long, content binary",
    )
    stale = sorted(tuple(r) for r in notifications.stale_notifications(notes, objects).collect())
    assert stale == [("", "b", ""), ("m6", "b", "gone")]
    resolved = notifications.resolve_notice_versions(notes, objects).collect()
    assert [(r.message_id, r.generation) for r in resolved] == [("m1", 2)]


def test_settle_policies(spark):
    rows = [
        (1, "a/order-1.json", "processing", '{"customer_email": "c@x.test", "quantity": 2}'),
        (2, "a/order-2.json", "processing", '{"customer_email": "c@x.test", "quantity": "lots"}'),
        (3, "a/note-3.txt", "processing", '{"_raw": "hello"}'),
        (4, "a/order-4.json", "pending", '{"customer_email": "c@x.test"}'),
    ]
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")
    from driftway.operators.lifecycle import settle_in_flight

    by_row = sorted(tuple(r) for r in settle_in_flight(staging, S.rule_set("plan")).collect())
    assert by_row == [(1, "accepted", None), (2, "rejected", "bad_cast"), (3, "rejected", "unrouted")]
    by_cycle = sorted(tuple(r) for r in settle_in_flight(staging, S.rule_set("plan"), policy="cycle").collect())
    assert by_cycle == [(1, "accepted", None), (2, "accepted", None), (3, "accepted", None)]
    failed = staging.where("id <> 1")
    assert {r.reason for r in settle_in_flight(failed, S.rule_set("plan"), policy="cycle").collect()} == {"load_failed"}


def test_reading_landed_files(spark, tmp_path):
    from driftway.sources.objects import read_object_files
    from driftway.streaming import ingest, runner

    # Made-up landed files: two buckets, one nested object, one name the file source skips.
    (tmp_path / "landing" / "bucket-a" / "2026" / "01").mkdir(parents=True)
    (tmp_path / "landing" / "bucket-b").mkdir(parents=True)
    (tmp_path / "landing" / "bucket-a" / "2026" / "01" / "order-1.json").write_bytes(b'{"customer_email": "c@x.test"}')
    (tmp_path / "landing" / "bucket-b" / "note-2.txt").write_bytes(b"not json")
    (tmp_path / "landing" / "bucket-b" / "_hidden.json").write_bytes(b"{}")
    root = str(tmp_path / "landing")
    got = sorted((r.bucket, r.object_name, bytes(r.content)) for r in read_object_files(spark, root).collect())
    assert got == [("bucket-a", "2026/01/order-1.json", b'{"customer_email": "c@x.test"}'),
                   ("bucket-b", "note-2.txt", b"not json")]
    staging_path = str(tmp_path / "staging")
    stream = ingest.object_file_stream(spark, root)
    runner.run_to_end(ingest.start_ingest(stream, staging_path, str(tmp_path / "ck")))
    staged = {r.object_name: (r.raw_payload, r.is_raw) for r in spark.read.parquet(staging_path).collect()}
    assert staged == {"2026/01/order-1.json": ('{"customer_email": "c@x.test"}', False),
                      "note-2.txt": ('{"_raw":"not json"}', True)}


def test_timestamps_do_not_depend_on_the_session_time_zone(spark):
    values = ["2026-01-05", "January 5, 2026", "2026-01-05T10:00:00+02:00", "1767225600"]
    df = one_col(spark, values).select(F.unix_seconds(parse_timestamp(F.col("v"))).alias("s"))
    before = [r.s for r in df.collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [r.s for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after == [1767571200, 1767571200, 1767600000, 1767225600]


def test_identities_take_string_values_only(spark):
    from driftway.operators.identity import identity_clusters
    from driftway.operators.profiling import top_identities

    rows = [
        (1, "a/user-1.json", "pending", '{"email": " A@X.test ", "email_address": "a2@x.test"}'),
        (2, "a/user-2.json", "pending", '{"customer_email": 12345, "email": "a2@x.test"}'),
        (3, "a/order-3.json", "pending", '{"customer_email": "", "user": ["b@x.test"], "customer": "c@x.test"}'),
        (4, "a/note-4.txt", "pending", '{"_raw": "a@x.test"}'),
    ]
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")
    top = {r.email: r.rows for r in top_identities(staging).collect()}
    assert top == {"a2@x.test": 2}
    clusters = sorted(tuple(r) for r in identity_clusters(staging).collect())
    assert clusters == [("a2@x.test", "a2@x.test", 2), ("a@x.test", "a2@x.test", 2), ("c@x.test", "c@x.test", 1)]


def test_discovered_entities(spark):
    from driftway.operators.discovery import discover_entities

    # Made-up payloads: two user stems, an order stem, an unknown entity and empty objects.
    rows = []
    for i in range(6):
        rows.append((i, f"a/user-signup-{i}.json", "pending", json.dumps({"name": "N", "email": f"u{i}@x.test", "plan": "free"})))
        rows.append((100 + i, f"a/order-{i}.json", "pending", json.dumps({"customer_email": "c@x.test", "item": "I", "quantity": i})))
        rows.append((200 + i, f"a/inventory-count-{i}.json", "pending", json.dumps({"sku": "S", "on_hand": i})))
        rows.append((300 + i, f"a/empty-object-{i}.json", "pending", "{}"))
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")
    # Feedback holds addresses too, so ``email`` can't mark users.
    more = [(400 + i, f"a/feedback-{i}.json", "pending", json.dumps({"email": "f@x.test"} | ({"rating": 3} if i % 2 else {"comment": "C"}))) for i in range(6)]
    staging = staging.union(spark.createDataFrame(more, staging.schema))
    got = {r.stem: tuple(r)[2:] for r in discover_entities(staging, S.rule_set("plan")).collect()}
    assert got["user-signup"] == ("users", "known", 1.0, ["name"], 1.0, 1.0)
    assert got["order"] == ("orders", "known", 1.0, ["customer_email"], 1.0, 1.0)
    assert got["inventory-count"] == ("inventory-count", "new", 0.0, ["on_hand"], 1.0, 1.0)
    assert got["feedback"] == ("feedback", "known", 1.0, ["comment", "rating"], 1.0, 1.0)
    assert got["empty-object"] == (None, "none", 0.0, None, None, None)


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
def test_discovered_filters_separate_entities(request, spark, folder):
    from driftway import jobs
    from driftway.functions.names import object_stem

    folder = request.getfixturevalue(folder)
    found = jobs.discover_entities(spark, folder).collect()
    entity = {r.stem: r.entity for r in found}
    filters = {r.entity: set(r.filter_keys) for r in found if r.entity}
    assert {"orders", "users", "feedback", "inventory-count"} == set(filters)
    keyed = []
    for stem, payload in spark.read.parquet(f"{folder}/staging.parquet").select(object_stem("object_name"), "raw_payload").collect():
        value = json.loads(payload or "0")
        if isinstance(value, dict) and value and "_raw" not in value:
            keyed.append((entity[stem], set(value)))
    for name, keys in filters.items():
        own = [e == name for e, have in keyed if have & keys]
        assert sum(own) >= 0.95 * len(own) and sum(own) >= 0.95 * sum(e == name for e, _ in keyed)


def test_suggested_aliases(spark):
    from driftway.operators.discovery import suggest_aliases

    # Made-up sign-ups that spell the address and the name two ways, never both in one payload.
    rows = []
    for i in range(8):
        if i % 2:
            payload = {"email": f"u{i}@x.test", "name": f"Name {i}", "plan": "free"}
        else:
            payload = {"email_address": f"u{i}@x.test", "full_name": f"Name {i}", "plan": "pro"}
        rows.append((i, f"a/user-signup-{i}.json", "pending", json.dumps(payload)))
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")
    got = [(r.key_a, r.key_b) for r in suggest_aliases(staging).orderBy("rank").collect()]
    assert set(got[:2]) == {("email", "email_address"), ("full_name", "name")}


def test_reports_count_the_rows_of_the_entity_tables(spark):
    """A quantity of white space is no number, so the order is in no table and no report."""
    from driftway.operators.identity import identity_activity
    from driftway.operators.reports import data_dictionary, load_report

    rows = [(1, "a/order-1.json", "processing", json.dumps({"customer_email": "a@x.test", "quantity": "  "})),
            (2, "a/order-2.json", "processing", json.dumps({"customer_email": "a@x.test", "quantity": "2"}))]
    staging = spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")
    assert routing.entity_rows(staging, S.PLAN_ORDERS).count() == 1
    assert {r["rows"] for r in data_dictionary(staging, [S.PLAN_ORDERS]).collect()} == {1}
    assert [tuple(r)[:2] for r in identity_activity(staging, S.rule_set("plan")).collect()] == [("a@x.test", 1)]
    empty = {e: spark.createDataFrame([], "source_id long") for e in S.ENTITIES}
    assert {r["entity"]: tuple(r)[1:] for r in load_report(staging, S.rule_set("plan"), empty).collect()}["orders"] == (0, 1, 1)


def test_a_notice_without_object_hides_no_other(spark):
    import tempfile

    from driftway.plans.ingest import append_notifications_to_staging

    def notice(name, generation=None):
        attributes = {"eventType": "OBJECT_FINALIZE", "bucketId": "b", "objectId": name} | ({"objectGeneration": generation} if generation else {})
        return ({"data": "", "attributes": attributes, "messageId": "m", "publishTime": ""}, "s")

    notices = spark.createDataFrame([notice("absent"), notice("present"), notice("present", "99")],
                                    "message struct<data string, attributes map<string,string>, messageId string, publishTime string>, subscription string")
    objects = spark.createDataFrame([(5, "b", "present", bytearray(b"{}"))], "generation long, bucket string, object_name string, content binary")
    path = tempfile.mkdtemp(prefix="notices-") + "/t"
    for _ in range(2):
        staged = append_notifications_to_staging(notices, objects, path).collect()
        assert [(r["message_id"], r["object_name"], r["generation"]) for r in staged] == [("m", "present", 5)]
