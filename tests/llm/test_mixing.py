import os
import re
from collections import defaultdict

import pytest

from driftway.llm.mixing import mix_sources, mixed_documents
from driftway.llm.queries import source_mix
from tests.llm.data import documents, shuffled_words


def targets(sizes, weights=(5, 2, 1), share=1.5, cap=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        scale = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if scale * weight[s] > cap * sizes[s]}
        if not over:
            return out | {s: scale * weight[s] for s in open_}
        out |= {s: cap * sizes[s] for s in over}
        left -= sum(cap * sizes[s] for s in over)
        open_ -= over
    return out


def check(rows, docs):
    size, source = {}, {}
    for i, text, s in docs:
        size[i], source[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), s
    by = defaultdict(int)
    for i, n in size.items():
        by[source[i]] += n
    want, taken = targets(by), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], by[source[r["doc_id"]]])
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
        assert 0 <= r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    for s in by:
        assert abs(taken[s] - want[s]) <= max(size[i] for i in size if source[i] == s) / 2 + 1e-6


def test_sources_come_near_their_targets(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    first, second = source_mix(spark, folder).collect(), source_mix(spark, folder).collect()
    check(first, docs)
    assert {r["doc_id"]: r["taken"] for r in first} == {r["doc_id"]: r["taken"] for r in second}


def test_odd_sources(spark):
    rows = [(i, " ".join(shuffled_words(20 + i % 50, i)), "big") for i in range(300)]
    rows += [(1000, "one two", "é"), (1001, None, "none"), (1002, "", None), (1003, "a b c d", None), (1004, "x", "Z")]
    docs = documents(spark, rows)
    check(mix_sources(docs).collect(), rows)
    assert mix_sources(docs.limit(0)).count() == 0
    mixed = mixed_documents(docs)
    assert mixed.columns == [*(c for c in docs.columns if c != "copies"), "copies"]
    assert {r["copies"] for r in mixed.collect()} <= {1, 2}
