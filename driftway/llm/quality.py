"""Choose texts that resemble good ones: importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.rows import uniform
from driftway.llm.words import split_words, text_chunks
from driftway.session import materialize

BUCKETS = 1 << 14
SAMPLE = 20_000  # labelled texts that stand for the target, about
EVIDENCE = 200  # n-grams that a text's mean log ratio counts for, whatever its length
BINS = 10_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram of three bytes, and of each word that repeats the one before it."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    gram = (wide[:-2] << 16) + (wide[1:-1] << 8) + wide[2:]
    bucket = (gram * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:-2] == text[2:]
    words = split_words(data, offsets)
    prints, text_of = words.fingerprints(), words.text_of()
    again = text_of[1:][(prints[1:] == prints[:-1]) & (text_of[1:] == text_of[:-1])]
    again = np.repeat(again, 6)  # about as many as the word has n-grams
    return np.concatenate([text[:-2][inside], again]), np.concatenate([bucket[inside], np.full(len(again), BUCKETS)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        good = np.asarray(batch["good"])
        for low, high, data, offsets in text_chunks(batch["text"]):
            text, bucket = _grams(data, offsets)
            raw += np.bincount(bucket, minlength=BUCKETS + 1)
            target += np.bincount(bucket[good[low:high][text]], minlength=BUCKETS + 1)
    seen = np.flatnonzero(raw)
    yield pa.record_batch([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])


def first_rows(rows: DataFrame, order: str, ties: str, count: int) -> DataFrame:
    """The ``count`` rows with the smallest ``order``; only those of one narrow bin are sorted, and by Spark's top-k."""
    low, high, total = rows.agg(F.min(order), F.max(order), F.count("*")).first()
    if count >= total or low == high:
        return rows if count >= total else rows.orderBy(order, ties).limit(count)
    place = F.least(F.floor((F.col(order) - low) / (high - low) * BINS), F.lit(BINS - 1))
    before = 0
    for r in rows.groupBy(place.alias("bin")).count().orderBy("bin").collect():
        if before + r["count"] > count:
            return rows.where(place < r["bin"]).unionByName(rows.where(place == r["bin"]).orderBy(order, ties).limit(count - before))
        before += r["count"]
    return rows


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
             sample: int = SAMPLE, seed: int = 9) -> DataFrame:
    """A sample of ``docs``, without replacement, in which texts that resemble the good ones are likelier.

    Two models count hashed n-grams: one over about ``sample`` texts labelled 1, the other over all texts. A text's
    weight is its mean log ratio between them, as if it had ``EVIDENCE`` n-grams. Adding Gumbel noise to the log
    weights and taking the first ones draws from the weights. ``share`` of the texts are drawn, by default as
    many as are good among the labelled ones (all, if none is labelled).

    Returns ``doc_id``, ``log_weight`` and ``priority``. Null and empty texts have a log weight of 0. Repeated rows
    share their noise. An empty table gives an empty sample.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("good_id"), (F.col(label_col) == 1).alias("fine"))
    total, fine = known.agg(F.count("*"), F.count_if("fine")).first()
    if share is None:
        share = fine / total if fine else 1.0
    chosen = known.where(F.col("fine") & (uniform(seed, "good_id") < sample / max(fine, 1))).select("good_id").distinct()
    texts = docs.join(F.broadcast(chosen), docs[id_col] == chosen["good_id"], "left").select(F.col("good_id").isNotNull().alias("good"), docs[text_col].cast("string").alias("text"))
    counts = texts.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = np.full(BUCKETS + 1, 0.5), np.full(BUCKETS + 1, 0.5)
    for r in counts:
        raw[r["bucket"]] += r["raw"]
        target[r["bucket"]] += r["target"]
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum()) if fine else np.zeros(BUCKETS + 1)
    ratio = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(len(batch["text"]))
            for low, high, data, offsets in text_chunks(batch["text"]):
                text, bucket = _grams(data, offsets)
                out[low:high] = np.bincount(text, ratio.value[bucket], high - low) / np.maximum(np.bincount(text, minlength=high - low), 1)
            yield pa.record_batch([batch["doc_id"], pa.array(out * EVIDENCE)], ["doc_id", "log_weight"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    noise = -F.ln(-F.ln(uniform(seed + 1, "doc_id")))
    weights = materialize(slim.mapInArrow(weigh, "doc_id long, log_weight double").withColumn("priority", F.col("log_weight") + noise), "weights")
    rows = weights.withColumn("last", -F.col("priority"))
    return first_rows(rows, "last", "doc_id", round(share * weights.count())).drop("last")
