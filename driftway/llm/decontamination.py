"""Training texts that hold passages of test items, word for word, edited or paraphrased."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from driftway.llm.words import NOT_WORD, Words, lower_ascii, ngram_fingerprints, split_words, text_chunks

SEED = 2  # words of an n-gram that makes a text a candidate
ALIKE = 0.5  # alignment score from which a passage counts, as a share of the item's words
LEAST_WORDS = 8  # shorter items are only recognised word for word
PASSAGE_WORDS = 13  # alignment score from which a passage counts, however long the item is: hardly ever common speech
BLOCK_WORDS = 1_000_000  # of test items that are held against all texts at once
AT_ONCE = 1_000_000  # seeds found, or words of passages, that are looked at together


@dataclass
class Items:
    """Test items, their words and their seeds: the rarest of their pairs of words.

    ``seeds`` is sorted; ``item`` and ``place`` say where each one stands. ``vocabulary`` holds each different word
    once, and ``held`` is sorted and says which item has which: item * len(vocabulary) + word. Items under LEAST_WORDS
    words have no seeds. ``short`` has, by their number of words, the sorted fingerprints of whole items and the items.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    length: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    vocabulary: np.ndarray
    held: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(lower_ascii(data), offsets, NOT_WORD, unspaced=True)


def seed_counts(texts: DataFrame, seeds: np.ndarray) -> np.ndarray:
    """How often each of ``seeds`` (sorted) stands in the one column of ``texts``."""
    index = texts.sparkSession.sparkContext.broadcast(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.value), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words = _split(data, offsets)
                total += np.bincount(_hits(words.fingerprints(), words.text_of(), SEED, index.value)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["seed", "times"])

    found = texts.mapInArrow(count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times")).toArrow()
    index.unpersist()
    times = np.zeros(len(seeds), np.int64)
    times[found["seed"].to_numpy()] = found["times"].to_numpy()
    return times


def item_blocks(texts: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Items]:
    """The test items in blocks of bounded size, with the seeds that are rarest in ``texts`` (one column); items that are null or without any word are left out."""
    ids, words, size = [], [], 0
    for row in items.select(id_col, F.col(text_col).cast("string")).where(F.col(text_col).isNotNull()).toLocalIterator():
        data = np.frombuffer(row[1].encode(), np.uint8)
        found = _split(data, np.array([0, len(data)])).fingerprints() if len(data) else np.zeros(0, np.uint64)
        if len(found):
            ids.append(row[0])
            words.append(found)
            size += len(found)
        if size >= BLOCK_WORDS:
            yield _indexed(ids, words, texts)
            ids, words, size = [], [], 0
    if ids:
        yield _indexed(ids, words, texts)


def _indexed(ids: list, words: list[np.ndarray], texts: DataFrame) -> Items:
    """Index a block of items.

    Each word that an edit changes, drops or adds costs 1 and parts the equal words around it at one place only. So an
    alignment that scores ``s`` holds ``s - 1`` pairs of neighbouring words of the item at least. Of an item with
    ``n`` pairs, one of the ``n - s + 2`` rarest is therefore found in every passage that counts.
    """
    length = np.array([len(w) for w in words])
    grams = [ngram_fingerprints(w if len(w) >= LEAST_WORDS else w[:0], SEED) for w in words]
    item, place = np.repeat(np.arange(len(ids)), [len(g) for g in grams]), np.concatenate([np.arange(len(g)) for g in grams])
    different, seed = np.unique(np.concatenate(grams), return_inverse=True)
    times = seed_counts(texts, different)[seed] if len(different) else seed
    order = np.lexsort((place, times, item))  # each item's pairs from rare to frequent
    order = order[place < length[item] + 1 - np.ceil(least_score(length[item]))]
    order = order[np.argsort(seed[order], kind="stable")]
    seeds = different[seed]
    vocabulary, word = np.unique(np.concatenate(words), return_inverse=True)
    held = np.unique(np.repeat(np.arange(len(ids)), length) * len(vocabulary) + word)
    short = {}
    for n in np.unique(length[length < LEAST_WORDS]).tolist():
        those = np.flatnonzero(length == n)
        whole = np.concatenate([ngram_fingerprints(words[i], n) for i in those])
        short[n] = np.sort(whole), those[np.argsort(whole, kind="stable")]
    return Items(np.array(ids, object), words, length, seeds[order], item[order], place[order], vocabulary, held, short)


def _find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The first place of each value in ``among``, which is sorted; -1 where it isn't there."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive runs of entries whose sizes add up to about ``most``."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=-1))
    yield from map(slice, edges, np.r_[edges[1:], len(sizes)])


def _next_row(row: np.ndarray, passage: np.ndarray, word: int, least: int) -> np.ndarray:
    """Scores of the alignments that end at each place of the passage, after one more word of the item."""
    steps = np.arange(len(row))
    new = np.maximum(row - 1, least)
    new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
    return np.maximum.accumulate(new + steps) - steps  # words added to the passage


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment by Smith and Waterman: its score, and the place in ``passage`` after its last word.

    Equal words score 1; a changed, missing or added word costs 1.
    """
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = _next_row(row, passage, word, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def align_whole(passage: np.ndarray, item: np.ndarray) -> int:
    """The best score of an alignment that takes in the whole item; words that the passage lacks cost 1 each."""
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        row = _next_row(row, passage, word, -len(item))
    return int(row.max())


def _reachable(known: np.ndarray, items: Items, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The most that the words from ``start`` to ``stop`` can score against each item.

    A word that the item lacks costs 1 in any alignment, and every other word scores 1 at most. So no alignment
    scores more than the best run of words counted in this way.
    """
    size = stop - start + 1  # with an empty place ahead of the first word
    low = np.cumsum(size) - size
    which = np.repeat(np.arange(len(size)), size)
    word = known[start[which] + np.arange(len(which)) - low[which] - 1]
    gain, at = np.full(len(which), -1), np.flatnonzero(word >= 0)
    gain[at[_find(item[which[at]] * len(items.vocabulary) + word[at], items.held) >= 0]] = 1
    gain[low] = 0
    total = np.cumsum(gain) - which * (2 * len(which) + 1)  # below all totals of the passage before
    return np.maximum.reduceat(total - np.minimum.accumulate(total), low)


def _candidates(text: np.ndarray, at: np.ndarray, entry: np.ndarray, first: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """(text, item, first word, last word + 1) of the passages that the seeds found point to."""
    many = np.searchsorted(items.seeds, items.seeds[entry], "right") - entry
    entry = np.repeat(entry, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    text, item, begins = np.repeat(text, many), items.item[entry], np.repeat(at, many) - items.place[entry]
    order = np.lexsort((begins, item, text))
    text, item, begins = text[order], item[order], begins[order]
    length = items.length[item]
    spare = length - np.ceil(least_score(length)).astype(int)  # words that an alignment can add and still score enough
    # Seeds that point to nearly the same passage belong to one candidate.
    new = np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begins[1:] - begins[:-1] > spare[1:])]
    a, b = np.flatnonzero(new), np.flatnonzero(np.r_[new[1:], True])
    return text[a], item[a], np.maximum(first[text[a]], begins[a] - spare[a]), np.minimum(first[text[a] + 1], begins[b] + length[a] + spare[a])


def least_score(length: np.ndarray) -> np.ndarray:
    """The score under which no passage of an item of so many words counts."""
    return np.minimum(ALIKE * length, PASSAGE_WORDS)


def holds(score: int, passage: np.ndarray, item: np.ndarray) -> bool:
    """Whether a passage with this local score counts.

    A few words in a row can be common speech. With a score under LEAST_WORDS, the passage must resemble the whole item.
    """
    least = least_score(len(item))
    return score >= least and (score >= LEAST_WORDS or align_whole(passage, item) >= least)


def _hits(prints: np.ndarray, text: np.ndarray, n: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, first entry of ``among``) of each n-gram found; none crosses from one text into the next."""
    entry = _find(ngram_fingerprints(prints, n), among)
    at = np.flatnonzero((entry >= 0) & (text[:len(entry)] == text[n - 1:][:len(entry)]))
    return at, entry[at]


def find_passages(column: pa.Array, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item, score, first word, last word) of the best passage of each item in each text."""
    for low, _, data, offsets in text_chunks(column):
        words = _split(data, offsets)
        prints, text, first = words.fingerprints(), words.text_of(), words.first
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for n, (whole, owner) in items.short.items():
            at, entry = _hits(prints, text, n, whole)
            for c in np.unique(text[at] * len(whole) + entry, return_index=True)[1]:
                t, begin = int(text[at[c]]), int(at[c] - first[text[at[c]]])
                for i in owner[entry[c]:np.searchsorted(whole, whole[entry[c]], "right")]:
                    best[t, int(i)] = 1.0, begin, begin + n - 1
        at, entry = _hits(prints, text, SEED, items.seeds)
        known = _find(prints, items.vocabulary) if len(at) else at
        for hits in _pieces(np.searchsorted(items.seeds, items.seeds[entry], "right") - entry, AT_ONCE):
            found = _candidates(text[at[hits]], at[hits], entry[hits], first, items)
            for part in _pieces(found[3] - found[2], AT_ONCE):
                of, item, start, stop = (x[part] for x in found)
                for c in np.flatnonzero(_reachable(known, items, item, start, stop) >= least_score(items.length[item])):
                    t, i, passage = int(of[c]), int(item[c]), prints[start[c]:stop[c]]
                    score, end = align(passage, items.words[i])
                    share = score / len(items.words[i])
                    if share > best.get((t, i), (0,))[0] and holds(score, passage, items.words[i]):
                        _, back = align(passage[:end][::-1], items.words[i][::-1])
                        best[t, i] = share, int(start[c] + end - back - first[t]), int(start[c] + end - 1 - first[t])
        for (t, i), passage in best.items():
            yield low + t, i, *passage


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each text and test item of which it holds a passage: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``last_word``.

    The rarest pairs of words of each item lead to every text that can score enough (see ``_indexed``), and an alignment of the words there scores how much of the item they
    hold. The items are held against all texts block by block. Words are runs of letters and digits with A-Z
    lower-cased; in scripts written without spaces, each character is a word. Items under LEAST_WORDS words are found
    word for word, so one of a single word is found wherever that word stands. Null and empty texts hold nothing; repeated rows and items give repeated results.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = items.schema[item_col].dataType
    schema, arrow_type = f"doc_id long, {item_col} {id_type.simpleString()}, score double, first_word long, last_word long", to_arrow_type(id_type)
    found = None
    for block in item_blocks(slim.select("text"), items, item_col, text_col):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if rows := list(find_passages(batch["text"], index.value)):
                    row, item, *values = map(pa.array, zip(*rows))
                    ids = pa.array([index.value.ids[i.as_py()] for i in item], arrow_type)
                    yield pa.record_batch([batch["doc_id"].take(row), ids, *values], ["doc_id", item_col, "score", "first_word", "last_word"])

        part = slim.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the texts that hold a passage of a test item (see ``leaked_items``), all columns unchanged."""
    kept = docs
    for block in item_blocks(docs.select(F.col(text_col).cast("string")), items, item_col, text_col):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                stays[[r[0] for r in find_passages(batch[text_col].cast(pa.string()), index.value)]] = False
                yield batch.filter(pa.array(stays))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
