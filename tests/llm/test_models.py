"""Learnt operators on small tables: accuracy on rows held out, and odd texts. All texts are made up for the tests."""

import os
import zlib

from driftway.llm.decontamination import drop_leaks, leaked_items
from driftway.llm.language_id import document_languages, fit_languages
from driftway.llm.quality import resample
from driftway.llm.queries import documents_by_quality, languages_of_documents, leaked_benchmark_items, toxic_documents
from driftway.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores
from tests.llm.data import documents, shuffled_words

ODD = [(1, None), (2, ""), (3, " \n"), (4, "123 !?"), (5, "ß" * 50_000), (5, "ß" * 50_000), (None, "some words here")]


def _folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_languages_and_toxicity_of_rows_held_out(spark):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{_folder()}/documents.parquet").collect()}
    found = languages_of_documents(spark, _folder()).collect()
    assert len(found) == len(docs) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    tested = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in found if r["held_out"]]
    assert sum(tested) >= 0.97 * len(tested)
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{_folder()}/labels.parquet").collect()}
    tested = [r["predicted"] == toxic[r["doc_id"]] for r in toxic_documents(spark, _folder()).collect() if r["held_out"] and r["doc_id"] in toxic]
    assert sum(tested) >= 0.9 * len(tested)


def test_good_texts_are_drawn(spark):
    drawn = {r["doc_id"] for r in documents_by_quality(spark, _folder()).collect()}
    labels = spark.read.parquet(f"{_folder()}/labels.parquet").collect()
    good, bad = ([r["doc_id"] in drawn for r in labels if r["quality"] == q] for q in (1, 0))
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_passages_of_items(spark):
    texts = {r["doc_id"]: " ".join(r["text"].split()) for r in spark.read.parquet(f"{_folder()}/documents.parquet").collect()}
    items = {r["item_id"]: " ".join(r["text"].split()) for r in spark.read.parquet(f"{_folder()}/benchmark.parquet").collect() if r["text"]}
    found = {(r["doc_id"], r["item_id"]) for r in leaked_benchmark_items(spark, _folder()).collect()}
    assert {(d, i) for i, item in items.items() if len(item.split()) >= 12 for d, text in texts.items() if item in text} <= found


def test_edited_passages_and_odd_texts(spark):
    item = shuffled_words(40, 1)
    edited = [w for i, w in enumerate(item) if i % 13] + ["end"]
    edited[10] = "changed"
    around = shuffled_words(300, 2)
    docs = documents(spark, [*ODD, (10, " ".join(around + item)), (11, " ".join(around[:90] + edited + around[90:])), (12, " ".join(around))])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect()) == [(10, 7), (11, 7)]
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == len(ODD) + 1
    assert leaked_items(docs, items.limit(0)).count() == 0 and leaked_items(docs.limit(0), items).count() == 0


def test_edited_item_that_was_copied_often(spark):
    item = shuffled_words(40, 1)
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = documents(spark, [(i, " ".join([*shuffled_words(30, 50 + i), edited])) for i in range(30)])
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in leaked_items(docs, items).collect()) == list(range(30))
    assert drop_leaks(docs, items).count() == 0


def test_common_speech_is_no_passage(spark):
    items = spark.createDataFrame([(7, "what is the name of the longest river in europe")], "item_id long, text string")
    docs = documents(spark, [(1, "she asked what is the name of your dog"), (2, "so what is the name of the largest river in europe then")])
    assert [r["doc_id"] for r in leaked_items(docs, items).collect()] == [2]


def test_short_items_and_scripts_without_spaces(spark):
    texts = ["Who wrote Hamlet?", "Zebra!", "中国的首都是哪里？", "日本で一番高い山の名前は何ですか。", "เมืองหลวงของประเทศไทยคือเมืองอะไร", "Qui a écrit « Candide » ?", "?!"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    around = " ".join(shuffled_words(20, 3))
    docs = [(i, f"{around} {t} {around}") for i, t in enumerate(texts)]
    docs += [(10, "who wrote about hamlet"), (11, "zebras who wrote"), (12, "问题：中国的首都是哪里，答案是北京"), (13, "昨日は日本で一番高い山の名は何ですかと聞いた"), (14, "hamlet? who wrote")]
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(documents(spark, docs), items).collect()}
    assert found == {(i, i) for i in range(6)} | {(12, 2), (13, 3)}


def test_parts_of_long_items(spark):
    long, middle = shuffled_words(500, 1), shuffled_words(59, 2)
    items = spark.createDataFrame([(7, " ".join(long)), (8, " ".join(middle))], "item_id long, text string")
    parts = [long[200:440], middle[10:39], long[:10]]
    docs = documents(spark, [(i, " ".join([*shuffled_words(50, 10 + i), *part, *shuffled_words(50, 20 + i)])) for i, part in enumerate(parts)])
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["last_word"]) for r in leaked_items(docs, items).collect()}
    assert found == {(0, 7): (50, 289), (1, 8): (50, 78)}


def test_only_toxic_texts_are_labelled(spark):
    # "vile" and "scum" stand for toxic words.
    texts = [(i, " ".join([*shuffled_words(30, i, 200), *(["vile", "scum"] if i % 10 == 0 else [])])) for i in range(1000)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1000, 20)], "doc_id long, toxic int")
    others = {i for i in range(1000) if i % 10}
    assert {r["doc_id"] for r in drop_toxic(docs, fit_toxicity(docs, labels, prior=0.1)).collect()} == others
    assert others <= {r["doc_id"] for r in drop_toxic(docs, fit_toxicity(docs, labels)).collect()}


def test_odd_texts_and_no_labels(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = fit_toxicity(docs, none)
    assert [r["predicted"] for r in toxicity_scores(docs, model).collect()] == [0] * len(ODD)
    assert drop_toxic(docs, model).collect() == docs.collect()
    assert resample(docs, none).count() == len(ODD) and resample(docs.limit(0), none).count() == 0
    rows = document_languages(docs, fit_languages(docs)).collect()
    assert [r["lang_pred"] for r in rows] == ["und"] * 4 + ["en"] * 3
    assert document_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
