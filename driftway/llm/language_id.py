"""Languages of code-switched texts: a linear-chain conditional random field labels every word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.rows import held_out, uniform
from driftway.llm.words import NOT_WORD, Words, lower_ascii, split_words, text_chunks

BUCKETS = 1 << 16
BLOCK = 256  # words of a chain walked one after the other; all blocks walk side by side
SAMPLE = 1_000  # texts of each language that the field is fitted on, about
PIECES, PIECE_WORDS = 3, 24  # each gives so many pieces of so many words
ASCII_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])


@dataclass
class Field:
    languages: list[str]
    emission: np.ndarray  # (BUCKETS, languages): weight of each feature
    transition: np.ndarray  # (languages, languages): weight of each step from word to word


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each word's lexicon entry, affixes of two to four bytes and inner n-grams of three bytes."""
    n = len(words.start)
    kinds = [words.fingerprints(), *(words.fingerprints(first=k) for k in (2, 3, 4)), *(words.fingerprints(last=k) for k in (2, 3, 4))]
    length = np.maximum(words.end - words.start - 2, 0)
    word = np.repeat(np.arange(n), length)
    at = np.repeat(words.start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(len(word)) if n else word
    data = words.data.astype(np.uint64)
    grams = (data[at] << np.uint64(16)) + (data[at + 1] << np.uint64(8)) + data[at + 2] if len(at) else np.zeros(0, np.uint64)
    kinds = [(k + np.uint64(i * 0x9E37)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48) for i, k in enumerate([*kinds, grams])]
    return np.concatenate([*[np.arange(n)] * 7, word]), np.concatenate(kinds).astype(np.int64)


def _emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """(words, languages) scores; each different word is looked up once."""
    _, first, place = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
    order = np.argsort(first)
    first, place = first[order], np.argsort(order)[place]
    kinds = Words(words.data, words.start[first], words.end[first], words.first)
    word, bucket = _features(kinds)
    return np.stack([np.bincount(word, w[bucket], len(first)) for w in weights.T], 1)[place]


def forward_backward(emission: np.ndarray, transition: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label at each word given all words up to it, and weights of all words after it.

    Chains lie one after the other; ``starts`` marks their first words, at which nothing carries over. The words are
    cut into blocks that walk side by side: first for the product of each block's steps, then, with what comes in
    from the blocks around it, for the words themselves.
    """
    n, k = emission.shape
    blocks = -(-n // BLOCK)
    local = np.ones((blocks * BLOCK, k))
    local[:n] = np.exp(np.clip(emission - emission.max(1, keepdims=True), -50, 0))
    fresh = np.zeros(blocks * BLOCK, bool)
    fresh[:n] = starts
    fresh[n:] = True
    local, fresh, step = local.reshape(blocks, BLOCK, k), fresh.reshape(blocks, BLOCK), np.exp(transition)

    def walk(state: np.ndarray, t: int) -> np.ndarray:
        mask = fresh[:, t].reshape(-1, *[1] * (state.ndim - 1))
        state = np.where(mask, state.sum(-1, keepdims=True), state @ step) * local[:, t].reshape(blocks, *[1] * (state.ndim - 2), k)
        return state / state.sum(tuple(range(1, state.ndim)), keepdims=True)

    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(BLOCK):
        whole = walk(whole, t)
    before, after = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        before[b] = before[b - 1] @ whole[b - 1]
        before[b] /= before[b].sum()
        after[-b - 1] = whole[-b] @ after[-b]
        after[-b - 1] /= after[-b - 1].sum()
    ahead, behind = np.empty((BLOCK, blocks, k)), np.empty((BLOCK, blocks, k))
    for t in range(BLOCK):
        before = ahead[t] = walk(before, t)
    for t in reversed(range(BLOCK)):
        behind[t] = after
        after = after * local[:, t]
        after = np.where(fresh[:, t, None], after.sum(1, keepdims=True), after @ step.T)
        after = after / after.sum(1, keepdims=True)
    return ahead.transpose(1, 0, 2).reshape(-1, k)[:n], behind.transpose(1, 0, 2).reshape(-1, k)[:n]


def fit_field(pieces: list[str], labels: np.ndarray, languages: list[str], steps: int = 60, rate: float = 0.15) -> Field:
    """Most likely weights, by ascent, for pieces of text joined to one chain that switches language between them."""
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(p.encode()) for p in pieces)])
    words = split_words(lower_ascii(data), offsets, NOT_WORD)
    gold = labels[words.text_of()]
    word, bucket = _features(words)
    n, k = len(gold), len(languages)
    weights, transition = np.zeros((BUCKETS, k)), np.zeros((k, k))
    starts = np.zeros(n, bool)
    starts[:1] = True
    truth = np.eye(k)[gold]
    steps_seen = truth[:-1].T @ truth[1:]
    squares, step_squares = np.full((BUCKETS, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(steps if n > 1 else 0):
        emission = np.stack([np.bincount(word, w[bucket], n) for w in weights.T], 1)
        ahead, behind = forward_backward(emission, transition, starts)
        chance = ahead * behind
        chance /= chance.sum(1, keepdims=True)
        miss = truth - chance
        slope = np.stack([np.bincount(bucket, m[word], BUCKETS) for m in miss.T], 1) - 0.02 * weights
        later = np.exp(np.clip(emission - emission.max(1, keepdims=True), -50, 0))[1:] * behind[1:]
        norm = ((ahead[:-1] @ np.exp(transition)) * later).sum(1, keepdims=True)
        step_slope = steps_seen - np.exp(transition) * (ahead[:-1].T @ (later / norm)) - 0.02 * transition
        squares += slope**2
        step_squares += step_slope**2
        weights, transition = weights + rate * slope / np.sqrt(squares), transition + rate * step_slope / np.sqrt(step_squares)
    return Field(languages, weights, transition)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, seed: int = 3) -> Field:
    """Fit on pieces of about ``sample`` texts of each language that aren't held out; a text's language labels its words."""
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(F.col(lang_col).cast("string")).count().collect()}
    languages = sorted(counts)
    if not languages:
        return Field([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    share = F.coalesce(*(F.when(F.col(lang_col) == x, min(1.0, sample / n)) for x, n in counts.items()))
    words = F.split(F.col(text_col), r"[\x20\x09-\x0D]+")
    # Pieces start anywhere in the whole text.
    pieces = F.array(*(F.array_join(F.slice("words", F.floor(uniform(seed + i, id_col) * F.greatest(F.size("words") - PIECE_WORDS, F.lit(1))).cast("int") + 1, PIECE_WORDS), " ") for i in range(PIECES)))
    rows = known.where(uniform(seed, id_col) < share).withColumn("words", words).select(F.col(lang_col).alias("lang"), F.explode(pieces).alias("piece"), uniform(seed, id_col, "piece").alias("turn")).collect()
    rows.sort(key=lambda r: (r["turn"], r["piece"]))
    return fit_field([r["piece"] for r in rows], np.array([languages.index(r["lang"]) for r in rows], int), languages)


def identify(column: pa.Array, field: Field) -> tuple[list[str], np.ndarray]:
    """Each text's main language and the share of its words, weighed by their chances, that are in it."""
    names, scores = ["und"] * len(column), np.zeros(len(column))
    for low, high, data, offsets in text_chunks(column) if field.languages else ():
        words = split_words(lower_ascii(data), offsets, NOT_WORD)
        if not len(words.start):
            continue
        starts = np.zeros(len(words.start), bool)
        starts[words.first[:-1][np.diff(words.first) > 0]] = True
        ahead, behind = forward_backward(_emissions(words, field.emission), field.transition, starts)
        chance = ahead * behind
        chance /= chance.sum(1, keepdims=True)
        text = words.text_of()
        share = np.stack([np.bincount(text, c, high - low) for c in chance.T], 1) / np.maximum(np.diff(words.first), 1)[:, None]
        letters = np.concatenate([[0], np.cumsum(ASCII_LETTER[data])])[offsets]
        for i in np.flatnonzero(np.diff(words.first)):
            if letters[i + 1] > letters[i] or any(map(str.isalpha, bytes(data[offsets[i]:offsets[i + 1]]).decode())):
                best = int(share[i].argmax())
                names[low + i], scores[low + i] = field.languages[best], min(1.0, share[i, best])
    return names, scores


def document_languages(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und`` and the score 0 where the text is null or has no letter, or if no language was learnt.
    Other columns aren't read; repeated rows get equal results.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    field = docs.sparkSession.sparkContext.broadcast(field)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(batch["text"], field.value)
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    return slim.mapInArrow(label, "doc_id long, held_out boolean, lang_pred string, score double")
