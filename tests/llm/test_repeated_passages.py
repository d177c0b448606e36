import hashlib
import os
import random
import re

from driftway.llm.queries import repeated_passages
from driftway.llm.repeated_passages import WINDOW, cut_repeats
from tests.llm.data import documents, shuffled_words


def expected(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first, out = {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW + 1):
            first.setdefault(hash(tuple(words[i][k:k + WINDOW])), i)
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - WINDOW + 1):
            if first[hash(tuple(w[k:k + WINDOW]))] < i:
                gone.update(range(k, k + WINDOW))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_passages_of_the_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in repeated_passages(spark, folder).collect()} == expected(rows)


def test_planted_passages_runs_and_odd_texts(spark):
    r = random.Random(4)
    passages = [shuffled_words(n, n, 30 if n % 2 else 5000) for n in (49, 50, 51, 52, 70, 90, 200)]
    passages += [["la"] * 60, ["la", "lo"] * 40, ["x"] * 30 + shuffled_words(25, 9), shuffled_words(25, 8) + ["x"] * 25]
    rows = [(0, None), (1, ""), (2, "la " * 49), (3, "la " * 500), (4, "LA " * 60), (5, "a b\x0bc\td"), (6, "q" * 200_000)]
    for i in range(120):
        text = shuffled_words(r.randrange(60), i)
        for p in r.sample(passages, r.randrange(3)):
            text += p[r.randrange(3):] + shuffled_words(r.randrange(40), -i)
        rows.append((10 + i, " ".join(text)))
    rows += [(500, rows[20][1]), (501, rows[20][1] + " end")]
    docs = documents(spark, rows).repartition(3)
    assert {r[0]: tuple(r[1:]) for r in cut_repeats(docs).collect()} == expected(rows)


def test_repeated_rows_null_identifiers_and_no_rows(spark):
    text = " ".join(shuffled_words(60, 1))
    docs = documents(spark, [(1, text), (1, text), (None, text), (None, "short")])
    assert sorted((r["doc_id"] or 9, r["n_removed"]) for r in cut_repeats(docs).collect()) == [(1, 0), (1, 0), (9, 0), (9, 60)]
    assert cut_repeats(docs.limit(0)).count() == 0
