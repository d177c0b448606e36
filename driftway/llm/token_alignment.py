"""Tokens of two vocabularies aligned by the bytes they cover, found by galloping through both lists of token ends."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftway.llm.rows import small_side
from driftway.llm.segments import spaced_segments, sums_by_text
from driftway.session import materialize

ID_BITS = 32  # a link is one number: the first vocabulary's token above these bits, the second's in them
MARKS = (",", "|", ";")  # behind a token: more of its side follow, the other side follows, the group ends


def gallop(ends: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place of the first number of ``ends[low:high]`` that isn't below each value; the last one never is.

    Steps from ``low`` on double until they pass the value, then a binary search looks inside the last step. All
    values move side by side.
    """
    step = np.ones(len(values), np.int64)
    further = np.ones(len(values), bool)
    while further.any():
        at = low + step
        further = (at < high) & (ends[np.minimum(at, high - 1)] < values)
        step[further] *= 2
    low, high = low + step // 2, np.minimum(low + step, high - 1)
    while (low < high).any():
        middle = (low + high) // 2
        below = ends[middle] < values
        low, high = np.where(below, np.minimum(middle + 1, high), low), np.where(below, high, middle)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the numbers that both ascending lists hold.

    The lists are cut into segments, ``a_first[i]:a_first[i + 1]`` and the same of ``b``, that end alike. In each, the
    shorter list leads and its numbers are looked for in the longer one.
    """
    a_leads = np.diff(a_first) <= np.diff(b_first)
    found = []
    for own, own_first, other, other_first, leads in ((a, a_first, b, b_first, a_leads), (b, b_first, a, a_first, ~a_leads)):
        size = np.diff(own_first)
        at = np.flatnonzero(np.repeat(leads, size))
        place = gallop(other, own[at], np.repeat(other_first[:-1], size)[at], np.repeat(other_first[1:], size)[at])
        same = other[place] == own[at]
        found.append((at[same], place[same]))
    (in_a, in_b), (also_b, also_a) = found
    return np.sort(np.concatenate([in_a, also_a])), np.sort(np.concatenate([in_b, also_b]))


def overlaps(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of ``b`` that overlaps each token of ``a``, and how many do, from the ends of both and the common ones.

    A token's last partner is the one its end falls in; its first follows from where the token before it ended.
    """
    last, shared = np.zeros(len(a), np.int64), np.zeros(len(a), bool)
    last[in_a], shared[in_a] = in_b, True
    last[~shared] = np.searchsorted(b, a[~shared])
    first = np.concatenate([[0], last[:-1] + shared[:-1]])[:len(a)]
    return first, last - first + 1


def _bytes_of_pieces(model) -> list[bytes]:
    """The bytes that each token of a SentencePiece model stands for."""
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


def _bytes_of_signs(tokenizer) -> list[bytes]:
    """The bytes that each token of a byte-level vocabulary stands for. Printable bytes are written as themselves, others as signs from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = {i: bytes(byte[c] for c in t) for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if all(c in byte for c in t)}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _ends_open(segment: str) -> bool:
    return segment[-1].isspace() or segment[-1] == "▁"


@dataclass
class Alignment:
    """Segments aligned between two vocabularies. ``numbers`` has each one's tokens of both, groups and links; ``links`` follow one after the other."""

    numbers: np.ndarray
    links: np.ndarray
    groups: list[str]
    broken: np.ndarray


class Aligner:
    """Aligns segments (see ``spaced_segments``) between a byte-level vocabulary and a SentencePiece model."""

    def __init__(self, level_file: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        self.last_space = self.b.encode(". ")[len(self.b.encode(".")):]
        self.bytes = _bytes_of_signs(self.a), _bytes_of_pieces(self.b)
        self.lengths = [np.array([len(x) for x in of], np.int64) for of in self.bytes]
        self.texts = [f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in MARKS]

    def _encode(self, side: int, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Tokens of a text in one vocabulary and where they end, or nothing if they don't spell the text."""
        if side:  # the model puts a space before all but an empty text, so one that is only a space has its tokens from elsewhere
            ids = self.b.encode(text[1:]) or self.last_space
        else:
            ids = self.a.encode(text, add_special_tokens=False).ids
        if b"".join(map(self.bytes[side].__getitem__, ids)) != text.encode():
            return None
        ids = np.array(ids, np.int64)
        return ids, np.cumsum(self.lengths[side][ids])

    def _encode_all(self, segments: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
        """For both vocabularies tokens, their ends, and each segment's first one; and which segments are broken.

        Segments don't change each other's tokens, so all are encoded as one text. One that ends with a space would do
        so to its follower; these stand last and are encoded alone. So are all, if the whole text isn't spelt right.
        """
        joined = next((i for i, s in enumerate(segments) if _ends_open(s)), len(segments))
        text = "".join(segments[:joined])
        whole = [self._encode(side, text) for side in (0, 1)] if joined else [(np.zeros(0, np.int64),) * 2] * 2
        if any(w is None for w in whole):
            joined, whole = 0, [(np.zeros(0, np.int64),) * 2] * 2
        sizes = np.cumsum([len(s.encode()) for s in segments[:joined]], dtype=np.int64)
        parts = [([ids], [ends], [np.zeros(1, np.int64), np.searchsorted(ends, sizes) + 1]) for ids, ends in whole]
        broken, at, counts = np.zeros(len(segments), bool), int(sizes[-1]) if joined else 0, [len(ids) for ids, _ in whole]
        for i, s in enumerate(segments[joined:], joined):
            own = [self._encode(side, s) for side in (0, 1)]
            broken[i] = own[0] is None or own[1] is None
            for side, (ids, ends, first) in enumerate(parts):
                if not broken[i]:
                    ids.append(own[side][0])
                    ends.append(own[side][1] + at)
                    counts[side] += len(own[side][0])
                first.append(np.array([counts[side]]))
            at += 0 if broken[i] else len(s.encode())
        return [tuple(map(np.concatenate, p)) for p in parts], broken

    def align(self, segments: list[str]) -> Alignment:
        """Align segments, those that end with a space last. Where tokens don't spell one byte by byte, it is ``broken`` and has none."""
        ((a, a_ends, a_first), (b, b_ends, b_first)), broken = self._encode_all(segments)
        first = a_first, b_first
        in_a, in_b = common_ends(a_ends, b_ends, *first)
        from_b, partners = overlaps(a_ends, b_ends, in_a, in_b)
        before = np.cumsum(partners) - partners
        links = np.repeat(a << ID_BITS, partners) | b[np.repeat(from_b - before, partners) + np.arange(partners.sum())]

        # Each group as text: its tokens of the first vocabulary, then those of the second.
        n = len(in_a)
        of_a, of_b = np.repeat(np.arange(n), np.diff(in_a, prepend=-1)), np.repeat(np.arange(n), np.diff(in_b, prepend=-1))
        marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks[0][in_a], marks[1][in_b] = 1, 2
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], in_b + 1])[of_a]] = a * len(MARKS) + marks[0]
        order[np.arange(len(b)) + (in_a + 1)[of_b]] = b * len(MARKS) + marks[1]
        texts = [self.texts[i] for i in order.tolist()]
        cuts = (first[0] + first[1]).tolist()
        groups = ["".join(texts[s:e]) for s, e in zip(cuts[:-1], cuts[1:])]
        sums = [np.diff(first[0]), np.diff(first[1]), np.diff(np.searchsorted(in_a, first[0])), np.diff(np.append(before, partners.sum())[first[0]])]
        return Alignment(np.stack(sums, axis=1), links, groups, broken)


@lru_cache(maxsize=1)
def _loaded(level_file: bytes, model: bytes) -> Aligner:
    """The aligner that a worker process keeps from task to task."""
    return Aligner(level_file, model)


def _aligner(level_file: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(level_file, model)
        for batch in batches:
            for part in spaced_segments(batch["text"]):
                order = np.argsort([_ends_open(s) for s in part.distinct], kind="stable")
                found = aligner.align([part.distinct[i] for i in order])
                which, first = np.argsort(order)[part.which], part.words.first
                broken = sums_by_text(found.broken[which], first) > 0
                n_a, n_b, n_groups, n_links = (np.where(broken, 0, sums_by_text(own[which], first)) for own in found.numbers.T)
                digests = [hashlib.sha256("".join([found.groups[w] for w in which[s:e].tolist()])[:-1].encode()).hexdigest() if n else ""
                           for s, e, n in zip(first[:-1], first[1:], n_a)]

                # Each text's different links with their number.
                ids, links = np.unique(found.links, return_inverse=True)
                size = found.numbers[:, 3]
                start, size = (np.cumsum(size) - size)[which], size[which]
                text = np.repeat(part.words.text_of(), size)
                place = np.arange(len(text)) + np.repeat(start - (np.cumsum(size) - size), size)
                keys, times = np.unique((text * max(len(ids), 1) + links[place])[~broken[text]], return_counts=True)
                text, link = keys // max(len(ids), 1), ids[keys % max(len(ids), 1)]
                places = pa.array(np.searchsorted(text, np.arange(part.high - part.low + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(places, pa.array(x)) for x in (link, times.astype(np.int32))]
                yield pa.record_batch([batch["doc_id"][part.low:part.high], *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()), *lists],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])
    return run


def aligned_tokens(docs: DataFrame, level_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens between two vocabularies, and say how usual its links are.

    A is the byte-level vocabulary in ``level_file``, B the SentencePiece model in ``model_file``; the driver reads
    both and the tasks get their content. Both encode a space and the text, special tokens' strings as plain text.
    Places where tokens of A and B both end cut them into groups, and an A and a B token are linked where their bytes
    overlap. A link's count is the number of rows that hold it, over all of ``docs``.

    Returns a row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with
    the highest count of their A token), ``count_sum`` (of its links' counts) and ``groups_sha256`` of the groups as
    ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that the tokens don't spell byte by byte, has no tokens:
    zeros and an empty digest. Repeated rows count each; an empty table gives an empty one.
    """
    content = []
    for path in (level_file, model_file):
        with open(path, "rb") as f:
            content.append(f.read())
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"
    aligned = materialize(slim.mapInArrow(_aligner(*content), schema).withColumn("row", F.monotonically_increasing_id()), "aligned")

    of_a = Window.partitionBy(F.shiftright("link", ID_BITS))
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("rows"))
    counts = small_side(counts.withColumn("best", F.col("rows") == F.max("rows").over(of_a)), "links")
    held = aligned.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("n")))).join(counts, "link")
    sums = held.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("rows")).alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
