import os
import re

from driftway.llm.license_scan import NOTICES, scan_licenses
from driftway.llm.queries import document_licenses
from tests.llm.data import documents, shuffled_words

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def check(rows, docs):
    texts = dict(docs)
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r[1:6]) == expected(texts[r["doc_id"]]), r
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_phrases_of_the_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    check(document_licenses(spark, folder).collect(), [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()])


def test_odd_texts_and_every_notice(spark):
    rows = [(1, "CC-BY cc by; cc cc by"), (2, None), (3, ""), (4, "general public license general public license"), (5, "... !"), (6, "cc éby"), (7, "all rights reserved")]
    rows += [(100 + i, " ".join([*shuffled_words(10 + 37 * i, i), text, *shuffled_words(50, -i)])) for i, text in enumerate(NOTICES.values())]
    docs = documents(spark, rows)
    got = scan_licenses(docs).collect()
    check(got, rows)
    labels = {r["doc_id"]: r["labels"].split(",") for r in got}
    assert all(label in labels[100 + i] for i, label in enumerate(NOTICES))
    assert scan_licenses(docs.limit(0)).count() == 0


def test_short_notices_need_the_name_of_the_license(spark):
    rows = [(1, "Licensed under the GNU General Public License, version 2.0", "gpl"), (2, "Released under the Apache License", ""),
            (3, "Licensed under the Apache License, Version 2.0", "apache"), (4, "Released under the MIT License", "mit-name"),
            (5, "Licensed under the Mozilla Public License, version 2.0", "")]
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(spark, [r[:2] for r in rows])).collect()}
    assert got == {i: label for i, _, label in rows}


def test_long_notices_in_all_blocks(spark):
    # The notices are made up for the test; few different words, so that blocks share many words with each of them.
    notices = {f"n{n}": " ".join(shuffled_words(n, n, 600)) for n in (20, 64, 100, 300)}
    rows = []
    for i, text in enumerate(notices.values()):
        for every in (3, 4, 6, 10, 1000):
            edited = ["changed" if k % every == 1 else w for k, w in enumerate(text.split())]
            rows.append((len(rows), " ".join([*shuffled_words(13 * len(rows), i, 600), *edited, *shuffled_words(70, -i, 600)])))
    want = {}
    for doc_id, text in rows:
        words, shares = text.split(), {}
        for label, notice in notices.items():
            held, size = set(notice.split()), 32
            while size < len(notice.split()):
                size *= 2
            share = max(len(held.intersection(words[max(0, at - size):at + size])) / len(held) for at in range(0, len(words), size))
            if share >= 0.8:
                shares[label] = share
        want[doc_id] = ",".join(sorted(shares)), max(shares.values(), default=0.0)
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(documents(spark, rows), notices=notices, names={}).collect()}
    assert got == want and sum(bool(labels) for labels, _ in want.values()) >= 12


def test_text_with_very_many_phrases(spark):
    row = scan_licenses(documents(spark, [(1, "x " + "cc by, " * 200_000)])).first()
    assert (row["n_base"], row["first_word"], row["last_word"]) == (200_000, 1, 399_999)
