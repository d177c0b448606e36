"""Texts cut where no token can cross, so that tokenizers see each different piece of text once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftway.llm.words import Words, text_chunks

SPACE = 0x20
TOGETHER = 2 << 20  # bytes of text whose segments are compared; the more, the fewer are tokenised again
# Middle bytes of characters that are white space or U+2581, the sign that tokenizers write for a space.
_MAYBE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A])


def split_segments(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut texts before each space that follows a sign.

    Tokens hold spaces at their start only, so none of them crosses such a place, and what stands before it doesn't
    change how the rest is split.
    """
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == SPACE) & (data[:-1] > SPACE)
    at = np.flatnonzero(begins & (np.concatenate([[0], data[:-1]]) >= 0x80))
    lead, middle = data[np.maximum(at - 3, 0)], data[np.maximum(at - 2, 0)]
    begins[at[(middle == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3) & _MAYBE_SPACE[middle]]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets))


@dataclass
class Segments:
    """Segments of the texts ``low`` to ``high`` of a batch: ``which`` names each one's entry in ``distinct``, ``first`` each text's first one."""

    low: int
    high: int
    words: Words
    which: np.ndarray
    distinct: list[str]


def spaced_segments(column: pa.Array) -> Iterator[Segments]:
    """Segments of a batch of texts with a space put before each text; null and empty texts have none."""
    column = column.cast(pa.large_string()).fill_null("")
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    spaced = pc.if_else(pc.equal(column, nothing), nothing, pc.binary_join_element_wise(nothing, column, space))
    for low, high, data, offsets in text_chunks(spaced, TOGETHER):
        words = split_segments(data, offsets)
        _, at, which = np.unique(words.fingerprints(), return_index=True, return_inverse=True)
        body = data.tobytes()
        yield Segments(low, high, words, which, [body[s:e].decode() for s, e in zip(words.start[at].tolist(), words.end[at].tolist())])


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's segments."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
