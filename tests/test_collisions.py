"""Column names that collide, keys that are always null, and streams over tables of several files."""

import os

from driftway.operators.profiling import approx_distinct_values, name_columns
from driftway.sources.tables import table_path
from driftway.streaming.runner import run_to_end, table_stream


def _staging(spark, *payloads):
    rows = [(i, f"2026/01/01/x-{i}.json", "pending", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id long, object_name string, status string, raw_payload string")


def test_suffixes_skip_names_that_keys_have_themselves(spark):
    got = {r["key"]: r["column_name"] for r in name_columns(_staging(spark, '{"Email":1,"email":2,"email_2":3,"EMAIL":4}')).collect()}
    assert got["email_2"] == "email_2" and len(set(got.values())) == 4
    assert set(got.values()) == {"email", "email_2", "email_3", "email_4"}


def test_a_key_without_values_has_a_row(spark):
    got = {r["key"]: tuple(r)[1:] for r in approx_distinct_values(_staging(spark, '{"a":null}', '{"a":null,"b":1}')).collect()}
    assert got == {"a": (0, 0), "b": (1, 1)}


def test_streams_read_tables_of_several_files(spark, tmp_path):
    path = table_path(str(tmp_path), "things")
    spark.range(100).repartition(3).write.parquet(path)
    assert os.path.isdir(path)
    query = table_stream(spark, str(tmp_path), "things").writeStream.format("memory").queryName("things").trigger(availableNow=True).start()
    run_to_end(query)
    assert spark.table("things").count() == 100
