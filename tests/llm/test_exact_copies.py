import hashlib
import os
from collections import defaultdict

import pytest

from driftway.llm.exact_copies import copy_groups, drop_copies
from driftway.llm.queries import exact_copies
from tests.llm.data import documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, choose):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(UPPER)].append(i)
    return {i: (choose(ids), len(ids), i == choose(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_groups_of_the_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    got = {r[0]: tuple(r[1:]) for r in exact_copies(spark, folder).collect()}
    assert got == expected(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect(), max)


@pytest.mark.parametrize("keep,choose", [("smallest", min), ("largest", max)])
def test_odd_texts(spark, keep, choose):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (6, " "), (-7, "x" * 100_000), (9, "X" * 100_000)]
    got = copy_groups(documents(spark, rows).repartition(5), keep).drop("print").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows, choose)


def test_many_runs_merge_in_several_rounds(spark):
    rows = [(i, f"text {i % 7}") for i in range(400)]
    got = copy_groups(documents(spark, rows).repartition(130)).drop("print").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows, min)


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "A"), (3, "b"), (None, "c"), (None, "c"), (None, "a"), (3, "d")])
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "c"), (1, "a"), (3, "b"), (3, "d")]
    assert drop_copies(docs.limit(0)).count() == 0
