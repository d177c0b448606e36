"""Vectorised words of a batch of texts: boundaries and 64-bit fingerprints, straight from Arrow's UTF-8 buffers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
PIECE_BYTES = 1 << 20  # bytes hashed at once; a longer word is one piece
CHUNK_BYTES = 1 << 20  # text handled at once by callers; a longer text is one chunk

# Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, Javanese, Chinese and Japanese.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3041, 0x312F),
            (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xA980, 0xA9DF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x20000)]
_SIGN, _ALONE = 1, 2

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(11).randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 8 * PIECE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are the words of text ``i``; ``start``/``end`` are byte places in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def fingerprints(self, first: int | None = None, last: int | None = None) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes, or of its ``first`` or ``last`` few (all of a shorter word)."""
        start = self.start if last is None else np.maximum(self.start, self.end - last)
        end = self.end if first is None else np.minimum(self.end, self.start + first)
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + PIECE_BYTES, "right")))
            piece = self.data[low:self.end[to - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[piece] * powers_of(_MULTIPLIER, len(piece)), out=sums[1:])
            s, e = start[at:to] - low, end[at:to] - low
            out[at:to] = (sums[e] - sums[s]) * powers_of(_INVERSE, len(piece) + 1)[s]
            at = to
        return mix(out)

    def text_of(self) -> np.ndarray:
        """Which text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@cache
def _kinds() -> np.ndarray:
    """_SIGN, _ALONE or 0 by code point; the last entry stands for all further ones, which are Chinese."""
    kinds = np.zeros(0x20001, np.uint8)
    for low, high in UNSPACED:
        kinds[low:high + 1] = _ALONE
    kinds[[i for i in range(128, 0x20000) if unicodedata.category(chr(i))[0] in "PSZ" or i in (0x200B, 0xFEFF)]] = _SIGN
    return kinds


def _beyond_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, last byte and kind of each character beyond ASCII."""
    start = np.flatnonzero(data >= 0xC0)
    lead = data[start].astype(np.int64)
    more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x3F >> more)
    for i in (1, 2, 3):
        code = np.where(i <= more, code << 6 | data[np.minimum(start + i, len(data) - 1)] & 0x3F, code)
    return start, np.minimum(start + more, len(data) - 1), _kinds()[np.minimum(code, 0x20000)]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, unspaced: bool = False) -> Words:
    """Maximal runs of bytes that are not separators; a word never crosses from one text into the next.

    With ``unspaced``, each character of a script written without spaces is a word, and signs beyond ASCII separate words too.
    """
    inside = ~separators[data]
    if unspaced:
        start, last, kind = _beyond_ascii(data)
        for i in range(4):
            inside[np.minimum(start + i, last)[kind == _SIGN]] = False
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    if unspaced:
        start, last = start[kind == _ALONE], last[kind == _ALONE]
        before, after = start[start > 0] - 1, last[last < len(data) - 1] + 1
        begins[start], ends[last], ends[before], begins[after] = True, True, inside[before], inside[after]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    ends[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and all others unchanged."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) for runs of about ``size`` bytes of text; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, body = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def ngram_fingerprints(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of the ``n`` words that start at each place (places near the end hold no whole n-gram)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_MULTIPLIER) + words[i:len(words) - n + 1 + i]
    return mix(out)
