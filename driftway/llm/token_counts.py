"""Token counts of every prefix of a text, by dynamic programming."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.llm.segments import spaced_segments, sums_by_text

REMEMBERED = 300_000  # segments, and pairs of tokens, that a task remembers; others are worked out again
NO_TOKEN = -1  # stands for the text's start, and for a character without a token, which is written as bytes


class PrefixCounter:
    """How many tokens each prefix of a text has, for a model of merged pieces.

    The tokens of a prefix are those of a shorter one and one more. Which one is it? The only token that ends there
    and that the model leaves apart from the token before it. So each prefix takes its count from an earlier one, and
    none is encoded as a whole.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        own = SentencePieceProcessor(model_proto=model)
        tokens = {own.id_to_piece(i): i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))}
        if any("▁" in t.lstrip("▁") for t in tokens):
            raise ValueError("the model has tokens that hold a space behind other characters")
        # Every end of a token, with the token's number if it is one itself.
        self.ends = {t[i:]: tokens.get(t[i:], NO_TOKEN) for t in tokens for i in range(len(t))}
        self.wall = next(c for c in map(chr, range(1, 0x110000)) if c not in self.ends and not any(c in t for t in tokens))
        self.skip = len(self.encode(self.wall))
        self.pieces = {i: t for t, i in tokens.items()} | {NO_TOKEN: ""}
        self.apart: dict[tuple[int, int], bool] = {}
        self.totals: dict[str, int] = {}
        self._text, self._last, self._counts = "", [NO_TOKEN], [0]

    def _stays_apart(self, pair: tuple[int, int]) -> bool:
        # Nothing merges with the wall, so what follows it is split as if it stood alone.
        found = self.encode(self.wall + self.pieces[pair[0]] + self.pieces[pair[1]])[self.skip:]
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        self.apart[pair] = apart = found == [t for t in pair if t != NO_TOKEN]
        return apart

    def counts(self, segment: str) -> list[int]:
        """Tokens of each prefix of a segment, the empty one first. What it shares with the segment before is reused."""
        text, last, counts, ends, apart = segment.replace(" ", "▁"), self._last, self._counts, self.ends, self.apart
        same = len(os.path.commonprefix([text, self._text]))
        del last[same + 1:], counts[same + 1:]
        for i in range(same + 1, len(text) + 1):
            start, token = i - 1, NO_TOKEN
            while start >= 0 and (token := ends.get(text[start:i])) is not None:
                if token != NO_TOKEN:
                    pair = last[start], token
                    if apart[pair] if pair in apart else self._stays_apart(pair):
                        break
                start -= 1
            else:
                start, token = i - 1, NO_TOKEN
            last.append(token)
            counts.append(counts[start] + (1 if token != NO_TOKEN else len(text[start].encode())))
        self._text = text
        return counts

    def total(self, segments: list[str]) -> np.ndarray:
        """Tokens of whole segments."""
        new = sorted(s for s in segments if s not in self.totals)
        found = {s: self.counts(s)[-1] for s in new}
        out = np.array([found[s] if s in found else self.totals[s] for s in segments], np.int64)
        if len(self.totals) < REMEMBERED:
            self.totals |= found
        return out


def _counter(model: bytes, limit: int, every_prefix: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model)
        for batch in batches:
            for part in spaced_segments(batch["text"]):
                first, words = part.words.first, part.words
                tokens = counter.total(part.distinct)[part.which]
                before = np.cumsum(tokens) - tokens
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                total, length = sums_by_text(tokens, first), sums_by_text(chars[words.end] - chars[words.start], first)
                fits = np.maximum(length - 1, 0)  # without the space put before the text
                for i in np.flatnonzero(total > limit):
                    own = before[first[i]:first[i + 1]] - before[first[i]]
                    at = int(np.searchsorted(own, limit)) - 1
                    inside = np.flatnonzero(own[at] + np.array(counter.counts(part.distinct[part.which[first[i] + at]])) <= limit)[-1]
                    fits[i] = chars[words.start[first[i] + at]] - chars[words.start[first[i]]] + inside - 1
                columns = [batch["doc_id"][part.low:part.high], batch["n_bytes"][part.low:part.high], *map(pa.array, (total, fits))]
                if every_prefix:
                    own = [np.array(counter.counts(s)[1:], np.int32) for s in part.distinct]
                    steps = [np.concatenate([np.zeros(0, np.int32), *(own[w] + np.int32(b) for w, b in zip(part.which[s:e], before[s:e] - before[s:s + 1]))])
                             for s, e in zip(first[:-1], first[1:])]
                    columns.append(pa.array([s[1:] for s in steps], pa.list_(pa.int32())))
                yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens", "fits", "counts"][:len(columns)])
    return count


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, every_prefix: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, and how much of it a budget of ``limit`` tokens (1 or more) holds.

    ``model_file`` is a SentencePiece model of merged pieces; the driver reads it and the tasks get its content.
    Counts are those of encoding the text without begin or end tokens.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fits``, the
    characters of the longest prefix with at most ``limit`` tokens. With ``every_prefix``, ``counts`` holds the tokens
    of the first character, the first two and so on; ``tokens_of_prefix`` and ``longest_prefix`` read it. Null counts
    as empty and has no tokens. Repeated rows and identifiers are counted each; an empty table gives an empty one.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_bytes long, n_tokens long, fits long" + (", counts array<int>" if every_prefix else "")
    counted = slim.mapInArrow(_counter(model, limit, every_prefix), schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokens_of_prefix(length: Column) -> Column:
    """Tokens of a text's first ``length`` characters (all of a shorter text), from its ``counts``."""
    return F.coalesce(F.get("counts", F.least(length, F.size("counts")) - 1), F.lit(0))


def longest_prefix(limit: int) -> Column:
    """Characters of the longest prefix with at most ``limit`` tokens, from its ``counts``."""
    places = F.transform("counts", lambda n, i: F.when(n <= limit, i + 1))
    return F.coalesce(F.array_max(places), F.lit(0))
