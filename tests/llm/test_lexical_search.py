"""Ranked search against a plain loop over all texts."""

import math
import random
import re
from collections import Counter

import pytest

from driftway.llm import lexical_search
from driftway.llm.lexical_search import search_texts
from tests.llm.data import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, queries, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts]
    texts, words = sum(n > 0 for *_, n in counts), sum(n for *_, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = set()
    for item, text in queries:
        scored = []
        for i, c, n in counts:
            m = 100 - 50 + 50 * n * texts // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t])
            if score:
                scored.append((-score, i is None, i or 0))
        out |= {(item, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("first_bucket", [20_000, 20])
def test_ranks_equal_a_plain_loop(spark, monkeypatch, first_bucket):
    monkeypatch.setattr(lexical_search, "FIRST_BUCKET", first_bucket)
    r = random.Random(5)
    word = lambda: f"w{min(int(r.paretovariate(0.6)), 400)}"
    docs = [(i, " ".join(word() for _ in range(r.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(400 + i, docs[7][1].upper()) for i in range(30)]  # equal scores
    docs += [(None, "W3 w9"), (500, None), (501, ""), (502, "-- ,,"), (7, docs[7][1]), (503, "É w5é 東京 w9 " * 50)]
    queries = [(i, " ".join(word() for _ in range(12))) for i in range(12)] + [(20, docs[7][1]), (21, "nowhere"), (22, None), (23, ""), (24, "東京, W9!"), (20, "w9")]
    found = search_texts(documents(spark, docs).repartition(5), spark.createDataFrame(queries, "item_id int, text string"), k=10)
    assert {tuple(x) for x in found.collect()} == plain_ranks(docs, queries, 10)


def test_queries_in_blocks_and_empty_tables(spark, monkeypatch):
    docs = [(1, "red green blue"), (2, "green"), (3, "red red")]
    queries = [(i, t) for i, t in enumerate(["red", "green blue", "blue"])]
    frame = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 1)
    assert {tuple(x) for x in search_texts(documents(spark, docs), frame).collect()} == plain_ranks(docs, queries, 50)
    assert search_texts(documents(spark, []), frame).count() == 0
    assert search_texts(documents(spark, docs), frame.limit(0)).count() == 0
