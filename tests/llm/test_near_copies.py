import os
import random
import re
from collections import defaultdict

import pytest

from driftway.llm.near_copies import drop_near_copies, near_copy_groups
from driftway.llm.queries import near_copies
from tests.llm.data import documents, shuffled_words


def expected(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for g in s:
            holders[g].append(i)
    seen = set()
    for ids in holders.values():
        seen.update((a, b) for x, a in enumerate(ids) for b in ids[x + 1:])
    for a, b in seen:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_groups_of_the_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in near_copies(spark, folder).collect()} == expected(rows, 3, 90)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_edited_copies_around_the_threshold(spark, n, percent):
    r, rows = random.Random(n), [(-1, None), (-2, ""), (-3, "one"), (-4, "One"), (-5, "two words"), (-6, "w1 " * 3000)]
    for group in range(12):
        text = shuffled_words(r.choice([4, 12, 60, 200]), group, 40 if group % 3 else 5000)
        for _ in range(12):
            copy = list(text)
            for _ in range(r.randrange(0, max(2, len(text) // 25))):
                copy[r.randrange(len(copy))] = f"x{r.randrange(9)}"
            rows.append((len(rows), " ".join(copy)))
    docs = documents(spark, rows).repartition(3)
    want = expected(rows, n, percent)
    assert {r[0]: tuple(r[1:3]) for r in near_copy_groups(docs, n, percent).collect()} == want
    left = drop_near_copies(docs, n, percent)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {c for _, c in want.values()}


def test_repeated_rows_null_identifiers_and_no_rows(spark):
    docs = documents(spark, [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z q"), (2, "x")])
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_copy_groups(docs, 3, 90).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in drop_near_copies(docs, 3, 90).collect()) == [(0, "x y z q"), (1, "a b c d"), (2, "x")]
    assert near_copy_groups(docs.limit(0)).count() == 0
