"""Rules for single payloads, on hand-built rows."""

from pyspark.sql import functions as F

from driftway.functions.payload import payload_fields
from driftway.operators import fields, lifecycle, profiling, routing
from driftway.plans.refresh import evolve_and_backfill
from driftway.plans.storage import append_absent
from driftway.specs import PLAN_ORDERS, rule_set
from driftway.streaming.aggregates import with_idle_entities


def _staged(spark, *payloads, name="order-{}.json"):
    rows = [(i, "landing", name.format(i), "pending", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id long, bucket string, object_name string, status string, raw_payload string")


def test_a_repeated_key_gives_its_last_value_and_counts_once(spark):
    staged = _staged(spark, '{"customer_email": "a@example.test", "item": "ink", "customer_email": "b@example.test"}')
    assert routing.entity_rows(staged, PLAN_ORDERS).first()["customer_email"] == "b@example.test"
    profile = {r["key"]: r["rows"] for r in profiling.profile_keys(staged).collect()}
    assert profile == {"customer_email": 1, "item": 1}
    assert staged.limit(0).select(payload_fields("raw_payload")).count() == 0


def test_white_space_is_no_integer_but_an_empty_text_is_null(spark):
    staged = _staged(spark, *('{"customer_email": "a@example.test", "quantity": "%s"}' % q for q in ("", " ", " 7 ")))
    rows = {r["source_id"]: r["quantity"] for r in routing.entity_rows(staged, PLAN_ORDERS).collect()}
    assert rows == {0: None, 2: 7}
    # Settling a cycle passes over white space.
    assert routing.quarantined_rows(staged, rule_set("plan")).count() == 0


def test_negative_numbers_are_seconds_before_1970(spark):
    staged = _staged(spark, '{"timestamp": -86400}', '{"timestamp": "-86400"}', '{"timestamp": "000000000000086400"}')
    got = {r["id"]: r["ts"] for r in fields.timestamp_fields(staged).selectExpr("id", "cast(ts as string) ts").collect()}
    assert got == {0: "1969-12-31 00:00:00", 1: None, 2: "1970-01-02 00:00:00"}


def test_keyed_append_writes_a_repeated_key_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, v string")
    for _ in range(2):
        assert append_absent(rows, str(tmp_path / "t"), ("id",)).count() == 2


def test_idle_entities_count_zero(spark):
    counts = spark.createDataFrame([("orders", 3)], "entity string, rows long")
    got = {r["entity"]: r["rows"] for r in with_idle_entities(counts, rule_set("plan")).collect()}
    assert got == {"orders": 3, "users": 0, "feedback": 0, "none": 0}


def test_evolved_tables_keep_declared_types_and_set_odd_rows_aside(spark, tmp_path):
    # Made-up orders: one has a quantity that is no number, one an account number of more than 64 bits.
    staged = _staged(
        spark, '{"customer_email": "a@example.test", "quantity": 2, "account": 123456789012345678901234}',
        '{"customer_email": "b@example.test", "quantity": "a few", "account": 7}').withColumn("status", F.lit("processing"))
    prod = {s.entity: spark.createDataFrame([], ", ".join(f"`{f.name}` {'string' if f.data_type == 'json' else f.data_type}" for f in s.fields))
            for s in rule_set("plan")}
    report = {r["entity"]: r for r in evolve_and_backfill(staged, prod, rule_set("plan"), str(tmp_path)).collect()}
    assert (report["orders"]["rows"], report["orders"]["rejected"], report["orders"]["new_columns"]) == (1, 1, 1)
    orders_table = spark.read.parquet(str(tmp_path / "orders"))
    assert dict(orders_table.dtypes)["quantity"] == "int"
    assert orders_table.select("source_id", "quantity", "account").collect() == [(0, 2, "123456789012345678901234")]
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "_quarantine/orders")).collect()] == [1]


def test_later_outcomes_and_claims_win_across_a_clock_change(spark):
    # In New York, 02:50 didn't exist on that day; read there, it would come after 03:10.
    rows = spark.sql("""select 1L id, 'one' cycle_id, 'rejected' status, 'unrouted' reason, timestamp_ntz'2025-03-09 02:50:00' at
                        union all select 1L, 'two', 'accepted', null, timestamp_ntz'2025-03-09 03:10:00'""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert lifecycle.latest_outcomes(rows.withColumnRenamed("at", "settled_at")).first()["cycle_id"] == "two"
        assert lifecycle.latest_claims(rows.withColumnRenamed("at", "claimed_at")).first()["cycle_id"] == "two"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
