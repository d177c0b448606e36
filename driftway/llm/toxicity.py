"""Toxic texts found by non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.rows import held_out, uniform
from driftway.llm.words import NOT_WORD, lower_ascii, split_words, text_chunks

BUCKETS = 1 << 20
AFFIXES = (None, 4, 5, 6)  # whole words, and their first bytes: they tie the forms of a word together
SAMPLE = 20_000  # texts that the model is fitted on, about: a quarter confirmed toxic, the others unlabelled
PRIOR = 0.05  # toxic share of all texts that is assumed where the labels don't tell
EVIDENCE = 20.0  # log-likelihood ratio from which a bucket tells toxic texts apart; chance hardly ever reaches it


@dataclass
class Model:
    """``weights`` by bucket, 0 where a bucket isn't used, and the ``bias``."""

    weights: np.ndarray
    bias: float


def _present(data: np.ndarray, offsets: np.ndarray, used: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) pairs, each once, of the buckets in use."""
    words = split_words(lower_ascii(data), offsets, NOT_WORD)
    text_of, pairs = words.text_of(), []
    for i, first in enumerate(AFFIXES):
        bucket = ((words.fingerprints(first=first) + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64)
        at = slice(None) if used is None else used[bucket]
        pairs.append(np.unique(text_of[at] * BUCKETS + bucket[at]))
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


def _sample_features(used: np.ndarray | None):
    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch["text"]):
                text, bucket = _present(data, offsets, used)
                first = np.searchsorted(text, np.arange(high - low + 1))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(bucket.astype(np.int32)))
                yield pa.record_batch([batch["toxic"][low:high], lists], ["toxic", "buckets"])
    return batches


def fit_non_negative(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, n: int, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier over ``n`` binary features, from positive and unlabelled examples.

    The risk of calling unlabelled texts positive also counts the positives among them. Their share, the class
    prior times the positives' own risk, is taken off. Where that makes the rest negative, the model has begun to
    learn single examples by heart, and the step goes back up that part instead of down.
    """
    rows = np.repeat(np.arange(len(positive) + len(unlabelled)), [len(x) for x in (*positive, *unlabelled)])
    columns = np.concatenate([*positive, *unlabelled, np.zeros(0, np.int64)]).astype(np.int64)
    p, total = len(positive), len(positive) + len(unlabelled)
    weights, bias = np.zeros(n), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], total) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = np.logaddexp(0, score)
        rest = as_negative[p:].mean() - prior * as_negative[:p].mean()
        slope = np.concatenate([-prior * chance[:p] / p, chance[p:] / (total - p)])
        if rest < 0:
            slope = -slope
        else:
            slope[:p] -= prior * (1 - chance[:p]) / p
        gradient = np.append(np.bincount(columns, slope[rows], n) + decay * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 prior: float | None = None, sample: int = SAMPLE, evidence: float = EVIDENCE, seed: int = 5) -> Model:
    """Fit on about ``sample`` texts that aren't held out: those confirmed as toxic, and a sample of all texts, whatever their label.

    ``prior`` is the toxic share of all texts. If it isn't given, it is the toxic share of the labelled rows, or PRIOR
    where no row is labelled 0; the 0 labels serve for nothing else. Without toxic rows every text scores 0.
    """
    known = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    count, toxic = known.agg(F.count("*"), F.sum("label")).first()
    if not toxic:
        return Model(np.zeros(BUCKETS, np.float32), -30.0)
    if prior is None:
        prior = toxic / count if toxic < count else PRIOR
    confirmed = known.where((F.col("label") == 1) & (uniform(seed, "labelled_id") < sample / 4 / toxic)).select("labelled_id").distinct()
    open_docs = docs.where(~held_out(id_col)).select(F.col(id_col).alias("text_id"), F.col(text_col).cast("string").alias("text"))
    drawn = uniform(seed + 1, "text_id") < sample * 3 / 4 / max(1, open_docs.count())
    # A confirmed text can be drawn as an unlabelled one too.
    roles = F.array_compact(F.array(F.when(F.col("labelled_id").isNotNull(), 1), F.when(drawn, 0)))
    texts = open_docs.join(F.broadcast(confirmed), F.col("text_id") == F.col("labelled_id"), "left").select(F.explode(roles).alias("toxic"), "text")

    # Which buckets tell toxic texts from all texts: each bucket's rates in both, compared in Spark.
    held = texts.mapInArrow(_sample_features(None), "toxic int, buckets array<int>")
    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    seen = held.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.sum("toxic").alias("p"), F.count("*").alias("all"))
    p, q = F.col("p"), F.col("all") - F.col("p")
    in_toxic, in_all, in_both = p / n[1], q / n[0], F.col("all") / (n[0] + n[1])
    ratio = 2 * (p * F.log(in_toxic / in_both) + F.when(q > 0, q * F.log(in_all / in_both)).otherwise(0.0))
    best = [r["bucket"] for r in seen.where((p > 0) & (in_toxic > in_all)).where(ratio >= evidence).select("bucket").orderBy("bucket").collect()]

    used = np.zeros(BUCKETS, bool)
    used[best] = True
    place = np.zeros(BUCKETS, np.int64)
    place[best] = np.arange(len(best))
    rows = texts.mapInArrow(_sample_features(used), "toxic int, buckets array<int>").toArrow().combine_chunks()
    toxic, size = rows["toxic"].to_numpy(), rows["buckets"].combine_chunks().value_lengths().to_numpy()
    lists = np.split(place[rows["buckets"].combine_chunks().flatten().to_numpy()], np.cumsum(size)[:-1])
    positive, unlabelled = ([x for x, t in zip(lists, toxic) if t == label] for label in (1, 0))
    fitted, bias = fit_non_negative(positive, unlabelled, prior, len(best))
    weights = np.zeros(BUCKETS, np.float32)
    weights[best] = fitted
    return Model(weights, float(bias))


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """The chance, by the model, that each text is toxic."""
    out = np.zeros(len(column))
    used = model.weights != 0
    for low, high, data, offsets in text_chunks(column):
        text, bucket = _present(data, offsets, used)
        out[low:high] = np.bincount(text, model.weights[bucket], high - low)
    return 1 / (1 + np.exp(-np.clip(out + model.bias, -30, 30)))


def toxicity_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).

    Null and empty texts get the score of a text without any known word. Repeated rows get equal scores.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_texts(batch["text"], model.value)
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                  ["doc_id", "held_out", "score", "predicted"])

    return slim.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score 0.5 or more, all columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch[text_col].cast(pa.string()), model.value) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
