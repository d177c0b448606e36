"""Ranked search of texts: impact vectors in order of length, pruned by bounds, and rescored in whole numbers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftway.llm.words import NOT_WORD, lower_ascii, split_words, text_chunks
from driftway.session import materialize

BLOCK_TERMS = 1_000_000  # terms of queries searched for at once, about; further queries take another pass
FIRST_BUCKET = 20_000  # texts with the longest vectors, about, which are searched first
SLACK = 1 + 1e-9  # bounds are kept in floating point, so they are taken a little too high


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            words = split_words(lower_ascii(data), offsets, NOT_WORD)
            prints = words.fingerprints().view(np.int64)
            terms = [np.unique(prints[s:e]) for s, e in zip(words.first[:-1], words.first[1:])]
            yield pa.record_batch([batch["item_id"][low:high], pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _term_counter(terms: np.ndarray):
    """Length of each text in terms, and how often it holds each of ``terms`` (sorted fingerprints, named by place)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch["text"]):
                words = split_words(lower_ascii(data), offsets, NOT_WORD)
                prints = words.fingerprints()
                place = np.minimum(np.searchsorted(terms, prints), len(terms) - 1)
                hit = terms[place] == prints
                keys, times = np.unique(words.text_of()[hit] * len(terms) + place[hit], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(high - low + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % len(terms), times)]
                yield pa.record_batch([batch["doc_id"][low:high], pa.array(np.diff(words.first).astype(np.int64)), *lists], ["doc_id", "n", "terms", "times"])
    return count


def _flat(column: pa.Array, to: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(to)


def _measurer(weights: np.ndarray, texts: int, words: int):
    """Turn term counts into impacts, and measure each vector.

    A term's weight is shared evenly between the vectors of text and query, so that texts with rare terms are long.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, of = batch["n"].to_numpy(), np.diff(batch["terms"].offsets.to_numpy())
            terms, times = _flat(batch["terms"], np.int64), _flat(batch["times"], np.int64)
            size = np.array([100 - 50 + 50 * x * texts // words for x in n.tolist()], np.int64)
            impacts = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(size, of))
            sums = np.concatenate([[0.0], np.cumsum(weights[terms] * impacts.astype(float) ** 2)])
            ends = np.concatenate([[0], np.cumsum(of)])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32))) for x in (terms, impacts)]
            yield pa.record_batch([batch["doc_id"], pa.array(np.sqrt(np.maximum(sums[ends[1:]] - sums[ends[:-1]], 0)) * SLACK), *lists], ["doc_id", "length", "terms", "impacts"])
    return measure


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending identifier."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.arange(len(scores))


def _searcher(queries: list[np.ndarray], weights: np.ndarray, least: np.ndarray, k: int):
    """The best ``k`` texts of a partition for each query, of those that score at least ``least``.

    Each batch of texts is one bucket; the longest vectors come first.
    """
    roots = np.sqrt(weights.astype(float))
    queries = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
    # Length of what is left of a query's vector behind each of its terms, from the heaviest on.
    behind = [np.sqrt(np.append(np.cumsum((roots[q] ** 2)[::-1])[::-1], 0.0)) * SLACK for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.maximum(least, 1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            length = batch["length"].to_numpy()
            if not len(length):
                continue
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            of = np.diff(batch["terms"].offsets.to_numpy())
            terms, impacts = _flat(batch["terms"], np.int64), _flat(batch["impacts"], np.int64)
            text, start = np.repeat(np.arange(len(of)), of), np.concatenate([[0], np.cumsum(of)])
            order = np.argsort(terms, kind="stable")
            lists = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            longest = length.max()
            for i, q in enumerate(queries):
                if behind[i][0] * longest < floor[i]:  # by Cauchy and Schwarz, no text of the bucket scores enough
                    continue
                # A text without any of the first terms can't make up for it with the others.
                leading = int(np.argmax(behind[i] * longest < floor[i]))
                listed = np.concatenate([order[lists[t]:lists[t + 1]] for t in q[:leading]])
                parts = weights[terms[listed]] * impacts[listed]
                score = np.bincount(text[listed], parts, len(of))
                own = np.bincount(text[listed], parts * impacts[listed].astype(float), len(of))
                # What a text can still get: the rest of its vector times the rest of the query's.
                rest = np.sqrt(np.maximum(length ** 2 * SLACK - own, 0)) * behind[i][leading]
                near = np.flatnonzero((score > 0) & ((score + rest) * SLACK >= floor[i]))
                if not len(near):
                    continue
                mine = np.zeros(len(weights), np.int64)
                mine[q] = weights[q]
                at = np.repeat(start[near] - (np.cumsum(of[near]) - of[near]), of[near]) + np.arange(of[near].sum())
                exact = np.add.reduceat(mine[terms[at]] * impacts[at], np.cumsum(of[near]) - of[near])
                enough = exact >= floor[i]
                scores, named = np.append(found[i][0], exact[enough]), np.append(found[i][1], ids[near][enough])
                top = _best(scores, named, k)
                found[i] = scores[top], named[top]
                if len(top) == k:
                    floor[i] = max(floor[i], scores[top].min())
        which = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        scores, ids = (np.concatenate([f[j] for f in found]) for j in (0, 1))
        named = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
        yield pa.record_batch([pa.array(which), named, pa.array(scores)], ["query", "doc_id", "score"])
    return search


FOUND = "query long, doc_id long, score long"


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(slim: DataFrame, items: list, k: int) -> DataFrame:
    """Search all texts for one block of queries (``item_id`` and ``terms``)."""
    spark = slim.sparkSession
    terms = np.unique(np.concatenate([np.array(r["terms"], np.int64) for r in items]).view(np.uint64))
    queries = [np.searchsorted(terms, np.array(r["terms"], np.int64).view(np.uint64)) for r in items]
    counted = materialize(slim.mapInArrow(_term_counter(terms), "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    texts, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    vectors = counted.where("size(terms) > 0").mapInArrow(_measurer(weights, texts, words), "doc_id long, length double, terms array<int>, impacts array<int>")
    vectors = materialize(vectors.where("length > 0").repartitionByRange(F.desc("length"), F.asc("doc_id")).sortWithinPartitions(F.desc("length")), "vectors")
    share = 1 - min(FIRST_BUCKET / max(texts, 1), 1.0)
    longest = vectors.agg(F.percentile_approx("length", share)).first()[0] or 0.0

    none = np.zeros(len(queries), np.int64)
    first = materialize(_top(vectors.where(F.col("length") >= longest).mapInArrow(_searcher(queries, weights, none, k), FOUND), k), "first-bucket")
    least = none.copy()
    for r in first.where(F.col("rank") == k).collect():
        least[r["query"]] = r["score"]
    # No query reaches its k-th best score with a shorter vector than this, so whole files of the table are passed over.
    reach = np.sqrt([weights[q].sum() for q in queries]) * SLACK
    shortest = float(min((s / r for s, r in zip(np.maximum(least, 1), reach) if r > 0), default=0.0))
    others = vectors.where((F.col("length") < longest) & (F.col("length") >= shortest)).mapInArrow(_searcher(queries, weights, least, k), FOUND)
    best = _top(first.drop("rank").unionByName(others), k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "query long, item_id long")
    return best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best texts for each query, ranked by the terms they share.

    Terms are runs of digits, A-Z (lower-cased) and characters beyond ASCII. A term weighs the more the fewer texts hold it, and
    counts the more often it stands in a text and the shorter that text is. Scores are sums of whole numbers, so
    reruns and any number of tasks give the same ranks.

    Each text is a vector of its terms' impacts. Vectors are kept in order of their length, and the longest are
    searched first. Their scores tell how long a vector must at least be for each query; shorter ones aren't read. In
    the others, a query's heaviest terms rule out most texts, and what is left is scored exactly.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, above 0; equal scores go by ascending
    identifier, null last. Null and empty texts hold no term, and queries without a term find nothing. Repeated rows are ranked
    each; an empty table of either kind gives an empty one.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = queries.select(F.col(query_id).cast("long").alias("item_id"), F.col(query_text).cast("string").alias("text"))
    items = materialize(items.mapInArrow(_query_terms, "item_id long, terms array<long>").where("size(terms) > 0").withColumn("row", F.monotonically_increasing_id()), "queries")
    terms = items.agg(F.sum(F.size("terms"))).first()[0]
    if terms is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    blocks = math.ceil(terms / BLOCK_TERMS)
    parts = [items.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == b).orderBy("row").collect() for b in range(blocks)]
    return reduce(DataFrame.unionByName, [_search_block(slim, part, k) for part in parts if part])
