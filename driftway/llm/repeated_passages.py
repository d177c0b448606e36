"""Passages that repeat across documents, found by recompression and cut out of all but the first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.exact_copies import merge_runs, write_runs
from driftway.llm.rows import content_print, small_side, texts_of
from driftway.llm.words import Words, powers_of, mix, split_words, text_chunks
from driftway.operators.skew import hot_keys, spread_join
from driftway.session import materialize

WINDOW = 50  # words in a row that make a passage
# A pair of equal words is named first, then three rounds name pairs of symbols, so a symbol has at most 2, 4, 8, 16
# words. Each step can change the outermost symbol of a passage, as it may pair with what stands outside: 2 + 2 + 4 + 8
# words. All symbols further inside are the same wherever the passage stands.
ROUNDS = 3
EDGE = 16
TOLD = 3  # symbols of fewer words are in too many texts to tell anything
FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def recompress(prints: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first word, words) of the symbols that the texts are parsed into; longer runs of one word have the name 0.

    A name is a fingerprint of what the symbol stands for, so all tasks give equal symbols equal names. Whether two
    neighbours pair depends on their names only: in each round a bit of its name makes a symbol a left or a right half.
    """
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(prints)))
    name, text = np.where(length == 1, prints[start], mix(prints[start] + np.uint64(1))), text[start]
    name[length > 2] = 0
    for step in range(ROUNDS):
        left = ((mix(name + np.uint64(step)) & np.uint64(1)) == 1) & (name != 0)
        pairs = np.flatnonzero(left[:-1] & ~left[1:] & (name[1:] != 0) & (text[1:] == text[:-1]))
        name[pairs] = mix(name[pairs] * np.uint64(FACTORS[0]) + name[pairs + 1])
        length[pairs] += length[pairs + 1]
        stays = np.ones(len(name), bool)
        stays[pairs + 1] = False
        name, text, start, length = name[stays], text[stays], start[stays], length[stays]
    return name, start, length


def _lists(text: np.ndarray, values: np.ndarray, rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _joined(words: Words, i: int, kept: np.ndarray | None = None) -> bytes:
    """The text's words (or those that are ``kept``) joined by one space."""
    a, b = words.first[i], words.first[i + 1]
    if a == b:
        return b""
    found = bytes(words.data[words.start[a]:words.end[b - 1]]).split()
    return b" ".join(found if kept is None else [found[j] for j in np.flatnonzero(kept)])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's length, digest and telling symbols: names, and places as first word * 32 + words."""
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            words = split_words(data, offsets)
            text = words.text_of()
            name, start, length = recompress(words.fingerprints(), text)
            told = (length >= TOLD) & (name != 0)
            name, start, length = name[told], start[told], length[told]
            text = text[start] if len(start) else start
            place = (start - words.first[text]) * 32 + length
            digests = [hashlib.sha256(_joined(words, i)).hexdigest() for i in range(high - low)]
            yield pa.record_batch([batch["doc_id"][low:high], batch["print"][low:high], pa.array(np.diff(words.first)), pa.array(digests), _lists(text, name.view(np.int64), high - low), _lists(text, place, high - low)],
                                  ["doc_id", "print", "n_words", "digest", "names", "places"])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that no symbol of this text alone excludes, as ranges of their first words."""
    for batch in batches:
        ranges = []
        for n, places in zip(batch["n_words"].to_pylist(), batch["alone"]):
            change = np.zeros(n - WINDOW + 2, np.int64)
            place = np.asarray(places.values) if places.is_valid else np.zeros(0, np.int64)
            start, end = place // 32, place // 32 + place % 32
            # The symbol is inside the part of these windows that is the same wherever they stand.
            low, high = np.maximum(end - WINDOW + EDGE, 0), np.minimum(start - EDGE, n - WINDOW) + 1
            low, high = low[low < high], high[low < high]
            np.add.at(change, low, 1)
            np.add.at(change, high, -1)
            open_ = np.concatenate([[False], np.cumsum(change)[:-1] == 0, [False]])
            ranges.append(np.flatnonzero(open_[1:] != open_[:-1]))
        some = np.array([len(r) > 0 for r in ranges], bool)
        batch = batch.filter(pa.array(some))
        yield pa.record_batch([batch["row"], batch["owner"], pa.array([r for r in ranges if len(r)], pa.list_(pa.int64()))], ["row", "owner", "ranges"])


def _window_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A fingerprint of 128 bits for each open window."""
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            words = split_words(data, offsets)
            prints = words.fingerprints()
            ranges = batch["ranges"][low:high]
            edges = np.asarray(ranges.flatten()).reshape(-1, 2)
            text = np.repeat(np.arange(high - low), np.diff(np.asarray(ranges.offsets)) // 2)
            size = edges[:, 1] - edges[:, 0]
            text = np.repeat(text, size)
            start = np.repeat(edges[:, 0] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            at, halves = words.first[text] + start, []
            for factor in FACTORS:
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(prints + np.uint64(factor)) * powers_of(factor, len(prints)))])
                halves.append(mix((sums[at + WINDOW] - sums[at]) * powers_of(pow(factor, -1, 1 << 64), len(prints) + 1)[at]))
            joined = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(np.stack(halves, 1).tobytes())]).cast(pa.binary())
            rows = pa.array(text + low)
            for a in range(0, len(at), 100_000):
                part = slice(a, a + 100_000)
                yield pa.record_batch([joined[part], batch["row"].take(rows[part]), batch["owner"].take(rows[part]), pa.array(start[part])], ["window", "row", "owner", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words removed from each text, and the digest of those that stay."""
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch["text"]):
            words, removed, digests = split_words(data, offsets), [], []
            for i in range(high - low):
                change = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int64)
                starts = np.asarray(batch["starts"][low + i].values)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW, -1)
                kept = np.cumsum(change)[:-1] == 0
                removed.append(len(kept) - int(kept.sum()))
                digests.append(hashlib.sha256(_joined(words, i, kept)).hexdigest())
            yield pa.record_batch([batch["row"][low:high], pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["row", "n_removed", "kept_sha256"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What stays of each document once passages that an earlier one has are removed.

    A passage is WINDOW words in a row; earlier documents have a smaller identifier. Every word of a repeated passage
    goes, judged on the texts as they are. The texts are parsed into symbols that are the same inside equal passages.
    A symbol that only one text has rules out all windows that hold it well inside. The few windows left are compared
    by fingerprint. Texts that are wholly equal are compared once.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words,
    joined by one space). Null text has no words. A null identifier comes after all others. Rows repeated under one
    identifier don't remove each other's words.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), content_print(F.col(text_col)).alias("print"), F.col(text_col).cast("string").alias("text"))
    parsed = slim.mapInArrow(_parse, "doc_id long, print long, n_words long, digest string, names array<long>, places array<long>")
    parsed = write_runs(parsed.withColumn("unnamed", F.col("doc_id").isNull()), ["digest"])
    texts = materialize(merge_runs(parsed.drop("names", "places", "print"), ["digest"], ["unnamed", "doc_id"]).select(
        "row", "doc_id", "n_words", "digest", F.col("best.row").alias("first_row"), F.col("best.doc_id").alias("first_id")), "texts")
    first = texts.where(f"row = first_row and n_words >= {WINDOW}").select("row", "n_words", F.xxhash64("digest").alias("whole"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("owner"))

    # Symbols that one text alone has: the text and a place in it come out of the count itself.
    # Equal texts count as one, by a number made of their digest.
    whole = F.xxhash64("digest")
    symbols = parsed.select(whole.alias("whole"), F.explode(F.arrays_zip("names", "places")).alias("s"))
    alone = symbols.groupBy(F.col("s.names").alias("name")).agg(F.min("whole").alias("whole"), F.max("whole").alias("other"), F.min("s.places").alias("place")).where("whole = other")
    alone = alone.groupBy("whole").agg(F.collect_list("place").alias("alone"))
    open_ = first.join(alone, "whole", "left").mapInArrow(_open_windows, "row long, owner long, ranges array<long>")

    found = texts_of(slim, parsed, open_)
    windows = found.select("row", "owner", "ranges", "text").mapInArrow(_window_prints, "window binary, row long, owner long, start long")
    owners = materialize(windows.groupBy("window").agg(F.min("owner").alias("earliest"), F.max("owner").alias("latest"), F.count("*").alias("times")).where("earliest < latest").drop("latest"), "owners")
    total = owners.agg(F.sum("times")).first()[0] or 0
    repeats = spread_join(windows, owners.drop("times"), "window", hot_keys(owners, "window", "times", total), "row").where("owner > earliest")
    starts = repeats.groupBy("row").agg(F.collect_list("start").alias("starts"))
    cut = found.select("row", "text").join(starts, "row").mapInArrow(_cut, "row long, n_removed long, kept_sha256 string")
    cut = small_side(cut.withColumnRenamed("row", "cut_row"), "cut")

    # A later copy of a whole text loses all of it; rows under the first one's own identifier fare like that one.
    same = F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = texts.withColumn("cut_row", F.when(same, F.col("first_row")).otherwise(-1 - F.col("row")))
    gone = ~same & (F.col("n_words") >= WINDOW)
    return texts.join(cut, "cut_row", "left").select(
        "doc_id", "n_words", F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
