"""Near copies: an exact similarity join of word n-gram sets with adaptive multi-match prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.llm.exact_copies import merge_runs, write_runs
from driftway.llm.rows import BROADCAST_ROWS, content_print, keep_rows, small_side, texts_of
from driftway.llm.words import lower_ascii, mix, ngram_fingerprints, split_words, text_chunks
from driftway.operators.graph import connected_components
from driftway.operators.skew import any_hot, hot_keys, spread_join
from driftway.session import materialize

BUCKETS = 1 << 16  # in which words and n-grams are counted to learn which are rare
CLASS_BITS = 5  # of a token: how frequent its n-gram is; the rest tells n-grams apart
PER_MATCH = 20  # tokens of a set for which one more shared prefix token is asked
CROWD = 8  # sets in a token's list from which the sets are sorted anew by exact counts
STEPS = 8  # in which the numbers of changes that alike sets can have are told apart
SIGNATURE = "doc_id long, print long, n_shingles long, one long, two long, matches long, prefix array<long>"


def _ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, fingerprint) of every n-gram, or of the whole text if it is shorter; each one's first word; all words' fingerprints."""
    words = split_words(lower_ascii(data), offsets)
    prints, text = words.fingerprints(), words.text_of()
    grams = ngram_fingerprints(prints, n)
    whole = text[:len(grams)] == text[n - 1:]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    sums = np.array([ngram_fingerprints(prints[words.first[i]:words.first[i + 1]], counts[i])[0] for i in short], np.uint64)
    at = np.flatnonzero(whole)
    return np.concatenate([text[at], short]), np.concatenate([grams[at], mix(sums + np.uint64(1))]), np.concatenate([at, words.first[short]]), prints


def _bucket(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(48)).astype(np.int64)


def _counter(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch["text"]):
                _, grams, _, prints = _ngrams(data, offsets, n)
                total[:BUCKETS] += np.bincount(_bucket(prints), minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(_bucket(grams), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "times"])
    return count


def _signer(n: int, percent: int, counts: np.ndarray, whole: bool = False):
    """Signs texts: set size, a fingerprint of the set in two numbers, and the prefix: its rarest tokens (``whole``: all tokens)."""
    of_words, of_grams = np.maximum(counts[:BUCKETS], 1), counts[BUCKETS:]
    chance = np.log2(of_words / max(of_words.sum(), 1))
    total, often = max(of_grams.sum(), 1), np.maximum(of_grams - 3 * of_grams.mean(), 0)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch["text"]):
                text, grams, first, prints = _ngrams(data, offsets, n)
                # Times an n-gram is expected: from how frequent its words are, or from its own bucket if that stands out.
                sums = np.concatenate([[0.0], np.cumsum(chance[_bucket(prints)])])
                expected = np.exp2(sums[np.minimum(first + n, len(prints))] - sums[first]) * total
                level = np.log2(1 + np.maximum(expected, often[_bucket(grams)])).astype(np.uint64)
                token = (np.minimum(level, np.uint64(31)) << np.uint64(64 - CLASS_BITS)) | (grams >> np.uint64(CLASS_BITS))
                order = np.argsort(token)
                small = text.astype(np.uint16) if high - low < 1 << 16 else text
                order = order[np.argsort(small[order], kind="stable")]
                text, token = text[order], token[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (token[1:] != token[:-1])
                text, token = text[new], token[new]

                size = np.bincount(text, minlength=high - low)
                start = np.concatenate([[0], np.cumsum(size)])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(token ^ np.uint64(salt)))]) for salt in (0x51, 0xA7)]
                one, two = (s[start[1:]] - s[start[:-1]] for s in sums)
                # Sets this alike share at least `least` tokens, so one of the first `base` of each is shared, two of one more, and so on.
                least = -(-size * percent // 100)
                base = np.where(size > 0, size - least + 1, 0)
                matches = np.minimum(1 + size // PER_MATCH, np.maximum(least, 1))
                length = size if whole else np.where(size > 0, base + matches - 1, 0)
                inside = np.arange(len(token)) - start[text] < length[text]
                places = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
                prefix = pa.ListArray.from_arrays(places, pa.array(token[inside].view(np.int64)))
                yield pa.record_batch([batch["doc_id"][low:high], batch["print"][low:high], *map(pa.array, (size, one.view(np.int64), two.view(np.int64), matches)), prefix],
                                      ["doc_id", "print", "n_shingles", "one", "two", "matches", "prefix"])
    return sign


def _comparer(n: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch["text"]):
                sets = []
                other = batch["other"][low:high].cast(pa.large_string())
                places = np.frombuffer(other.buffers()[1], np.int64)[other.offset:other.offset + len(other) + 1]
                for body, ends in ((data, offsets), (np.frombuffer(other.buffers()[2], np.uint8)[places[0]:places[-1]], places - places[0])):
                    text, grams, *_ = _ngrams(body, ends, n)
                    order = np.lexsort((grams, text))
                    text, grams = text[order], grams[order]
                    new = np.ones(len(text), bool)
                    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
                    sets.append((text[new], grams[new]))
                text, grams = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((grams, text))
                text, grams = text[order], grams[order]
                both = np.bincount(text[1:][(text[1:] == text[:-1]) & (grams[1:] == grams[:-1])], minlength=high - low)
                union = np.bincount(text, minlength=high - low) - both
                alike = pa.array(100 * both >= percent * union)
                yield pa.record_batch([batch[c][low:high].filter(alike) for c in ("src", "dst")], ["src", "dst"])
    return compare


def _compared(docs: DataFrame, sets: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose whole texts are alike enough."""
    rows = pairs.select(F.col("src").alias("row")).union(pairs.select("dst")).groupBy("row").agg(F.count("*").alias("times"))
    texts = texts_of(docs, sets, rows)
    total = pairs.count()
    hot = any_hot(hot_keys(texts, "row", "times", total), total)
    left = spread_join(pairs.withColumnRenamed("src", "row"), texts.select("row", "text"), "row", hot, "dst")
    both = spread_join(left.select(F.col("row").alias("src"), F.col("dst").alias("row"), F.col("text").alias("other")), texts.select("row", "text"), "row", hot, "src")
    return materialize(both.select("src", F.col("row").alias("dst"), "text", "other").mapInArrow(_comparer(n, percent), "src long, dst long"), "links")


def _open_lists(tokens: DataFrame) -> DataFrame:
    """The lists (rows with one ``token``) that hold several groups (``part``), with each list's largest group as ``main``."""
    parts = tokens.groupBy("token", "part").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("token").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    return materialize(tokens.join(mixed, "token"), "open")


def _across(lists: DataFrame, near: Column, *more: Column) -> DataFrame:
    """Pairs ``a`` and ``b`` of one list for which ``near`` holds, as ``src`` and ``dst``, and ``more`` of them: rows outside its largest group against all others."""
    a, b = lists.where("part <> main").alias("a"), lists.alias("b")
    apart = (F.col("a.token") == F.col("b.token")) & (F.col("a.part") != F.col("b.part")) & ((F.col("b.part") == F.col("b.main")) | (F.col("a.row") < F.col("b.row")))
    return a.join(b, apart & near).select(F.greatest("a.row", "b.row").alias("src"), F.least("a.row", "b.row").alias("dst"), *more)


def _candidates(tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs (``src``, ``dst``) from different groups that share enough of their prefixes to be alike.

    ``tokens`` has ``row``, ``size``, ``matches``, ``token``, its row's group ``part`` and ``spare``: how many tokens the
    row's prefix has besides these.
    """
    near = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    # Of the tokens that the pair must share, those that can lie behind its prefixes needn't be in them.
    behind = F.greatest(*(F.ceil(F.col(f"{x}.size") * percent / 100) - F.col(f"{x}.matches") for x in "ab"))
    needed = F.ceil((F.col("a.size") + F.col("b.size")) * percent / (100 + percent)) - behind
    needed = F.greatest(F.least("a.matches", "b.matches"), needed) - F.least("a.spare", "b.spare")
    pairs = _across(_open_lists(tokens), near, needed.alias("needed")).groupBy("src", "dst")
    return pairs.agg(F.count("*").alias("shared"), F.max("needed").alias("needed")).where("shared >= needed").select("src", "dst")


def _placed(tokens: DataFrame, of: list[str], size: str) -> DataFrame:
    """Tokens that several sets have, with ``listed`` (how many) and ``place`` in their set, sorted from rare to frequent.

    ``of`` names the columns that tell sets apart, and ``size`` the one with their size.
    """
    lists = tokens.groupBy("token").agg(F.count("*").alias("listed")).where("listed > 1")
    total = tokens.count()
    tokens = spread_join(tokens, lists, "token", any_hot(hot_keys(lists, "token", "listed", total), total), "row")
    of_set = Window.partitionBy(*of)
    behind = F.col(size) - F.count("*").over(of_set)  # those in no list come first
    return tokens.withColumn("place", F.row_number().over(of_set.orderBy("listed", "token")) + behind)


def _changes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """How the rows of each token's list differ from one of them, the list's ``hub``: the tokens that only one of both has."""
    hubs = members.groupBy("token").agg(F.max(F.struct("weight", "row"))["row"].alias("hub"))
    pairs = materialize(members.join(hubs, "token").where("row <> hub").select("row", "hub").distinct(), "crowds")
    followers = pairs.groupBy("hub").agg(F.count("*").alias("rows"))
    of_hub = sets.select(F.col("row").alias("hub"), F.col("size").alias("hub_size"), F.col("part").alias("hub_part"), F.col("tokens").alias("hub_tokens"))
    total = pairs.count()
    both = spread_join(pairs.join(sets, "row"), of_hub, "hub", any_hot(hot_keys(followers, "hub", "rows", total), total), "row")
    changes = F.concat(F.array_except("tokens", "hub_tokens"), F.array_except("hub_tokens", "tokens"))
    return materialize(both.select("row", "size", "part", "hub", "hub_size", "hub_part", changes.alias("changes")).withColumn("changed", F.size("changes")), "changes")


def _crowd_candidates(texts: DataFrame, joined: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (``src``, ``dst``) of ``texts`` from different groups that may be alike, where many texts are nearly so.

    Prefixes sorted by exact counts leave lists of texts that have almost everything in common. Each text of such a
    list is described by its changes against the list's hub. Two texts differ in what only one of both changed, so
    they are alike if both are close to the hub (and linked to it), or if they share a good part of their changes.
    The latter is a similarity join again, over small sets that are mostly different.
    """
    signed = texts.select(F.col("row").alias("doc_id"), F.lit(0).cast("long").alias("print"), "text").mapInArrow(_signer(n, percent, np.zeros(2 * BUCKETS, np.int64), whole=True), SIGNATURE)
    sets = signed.select(F.col("doc_id").alias("row"), F.col("n_shingles").alias("size"), F.col("prefix").alias("tokens"))
    sets = materialize(sets.join(joined, "row", "left").withColumn("part", F.coalesce("component", "row")).drop("component"), "whole-sets")
    tokens = _placed(sets.select("row", "size", "part", F.explode("tokens").alias("token")), ["row"], "size")
    base = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    tokens = tokens.withColumn("weight", F.sum("listed").over(Window.partitionBy("row"))).where(F.col("place") <= base)
    tokens = materialize(tokens.drop("listed", "place"), "rarest")
    lists = tokens.groupBy("token").agg((F.count("*") > CROWD).alias("long"))
    tokens = materialize(tokens.join(lists, "token").withColumn("spare", F.count_if("long").over(Window.partitionBy("row"))), "sorted-anew")
    few = _candidates(tokens.where("not long").select("row", "size", "part", "token", "spare", F.lit(1).cast("long").alias("matches")), percent)

    # Of two sets with x and y tokens, alike ones differ in (x + y) * apart tokens at most.
    apart = (100 - percent) / (100 + percent)
    changes = _changes(tokens.where("long"), sets)
    near_hub = F.col("changed") * (100 + percent) <= (F.col("size") + F.col("hub_size")) * (100 - percent)
    to_hub = changes.where(near_hub).where("part <> hub_part").select(F.greatest("row", "hub").alias("src"), F.least("row", "hub").alias("dst"))
    changes = changes.withColumn("part", F.when(near_hub, F.col("hub_part")).otherwise(F.col("part")))
    changes = changes.select("row", "size", "part", "hub", "hub_size", "changed", F.explode("changes").alias("token")).withColumn("token", F.xxhash64("hub", "token"))
    changes = materialize(_placed(changes, ["row", "hub"], "changed").drop("listed"), "placed")

    # How far down its changes a text must look depends on how many its partner has, so lists are kept by both numbers, in steps.
    def step(changed: Column) -> Column:
        return F.floor(F.log(F.greatest(changed, F.lit(0)) + F.col("hub_size")) / math.log1p(max(100 - percent, 1) / percent / STEPS))

    reach = F.ceil(F.col("size") * (100 - percent) / percent)
    most = F.col("changed") + reach - 2 * (F.col("place") - 1)
    changes = changes.where((F.col("place") - 1 <= reach) & (most >= 0)).withColumn("own", step(F.col("changed")))
    changes = changes.withColumn("other", F.explode(F.sequence(step(F.col("changed") - reach), step(most))))
    changes = changes.withColumn("token", F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")))
    changes = _open_lists(changes.select("row", "size", "part", "token", "changed", "place", "own", "other"))
    more = F.col("a.changed") - F.col("b.changed")
    differ = (F.col("a.size") + F.col("b.size")) * apart + 1e-6
    near = (F.col("a.own") == F.col("b.other")) & (F.col("a.other") == F.col("b.own"))
    near &= (2 * (F.col("a.place") - 1) <= more + differ) & (2 * (F.col("b.place") - 1) <= differ - more)
    return few.union(to_hub).union(_across(changes, near))


def near_copy_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar texts.

    A document's set holds its different n-grams of words (A-Z lower-cased; a shorter text is one n-gram). Two
    documents are linked when their sets share at least ``percent`` hundredths of their union. Every link is found:

    1. Words and n-grams are counted over all texts, in buckets, to sort each set from rare to frequent.
    2. Equal sets become one. Sets that are alike share a token among their first few (the prefix). A large set
       would meet many others by chance, so its prefix is longer, and a pair must share the more of it.
    3. In each token's list, all sets are compared with the one that has most in common with others. A large group of copies is linked by that.
    4. Then only sets that aren't in one group yet are compared, so pairs within a group are never listed. Sets in
       long lists are first sorted anew by exact counts: what copies have in common moves back, their edits come first.
       Where that leaves long lists, sets are compared by how they differ from one set of the list.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest identifier reachable by
    links, its own included) and ``print``. Null and empty texts have an empty set and no link. A null identifier is
    reached by links but never names a group of others. Repeated rows are linked like any equal texts.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), content_print(F.col(text_col)).alias("print"), F.col(text_col).cast("string").alias("text"))
    counts = np.zeros(2 * BUCKETS, np.int64)
    counted = slim.select("text").mapInArrow(_counter(n), "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    counts[counted["bucket"].to_numpy()] = counted["times"].to_numpy()
    signed = slim.mapInArrow(_signer(n, percent, counts), SIGNATURE)
    sets = write_runs(signed.withColumn("unnamed", F.col("doc_id").isNull()), ["one", "two"])
    keys = ["one", "two", "n_shingles"]
    filled = sets.where("n_shingles > 0")
    grouped = materialize(merge_runs(filled.drop("prefix", "matches", "print"), keys, ["unnamed", "doc_id"]).select("row", "doc_id", F.col("best.row").alias("set"), F.col("best.doc_id").alias("first_id")), "sets")

    firsts = grouped.where("row = set").select("row")
    tokens = filled.join(firsts, "row").select("row", F.col("n_shingles").alias("size"), "matches", F.explode("prefix").alias("token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("listed")).where("listed > 1")
    lists = materialize(lists, "lists")
    total = lists.agg(F.sum("listed")).first()[0] or 0
    hot = any_hot(hot_keys(lists, "token", "listed", total), total)
    tokens = materialize(spread_join(tokens, lists, "token", hot, "row"), "listed")

    # Sets with too few listed tokens for any partner, the smallest included, are done.
    least = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / PER_MATCH)
    rows = tokens.groupBy("row", "size").agg(F.count("*").alias("all"), F.count_if(F.col("listed") > CROWD).alias("spare"), F.sum("listed").alias("weight")).where(F.col("all") >= least)
    rows = small_side(rows.select("row", "weight", "spare", (F.col("spare") >= least).alias("crowded")), "rows")
    tokens = materialize(tokens.join(rows, "row"), "tokens")

    # The set with the longest lists has the fewest edits of its own. Most of its group is linked to it; what this
    # leaves out is found below.
    hubs = tokens.groupBy("token").agg(F.max(F.struct("weight", "row"))["row"].alias("hub"))
    base = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    stars = spread_join(tokens, hubs, "token", hot, "row").where("row <> hub").groupBy("row", "hub", "size").agg(F.count("*").alias("shared")).where(F.col("shared") * 3 >= base)
    stars = materialize(stars.select(F.col("row").alias("src"), F.col("hub").alias("dst")), "stars")
    links = _compared(slim, sets, stars, n, percent)
    joined = materialize(_labels(links), "joined")
    if joined.count() <= BROADCAST_ROWS:
        joined = F.broadcast(joined)

    # Alike sets that share a short list are found there; all others stand together in long lists only.
    short = tokens.where(F.col("listed") <= CROWD)
    crowds = rows.where("crowded").select("row")
    short = short.join(joined, "row", "left").withColumn("part", F.coalesce("component", "row")).drop("component")
    pairs = _candidates(short, percent).union(_crowd_candidates(texts_of(slim, sets, crowds), joined, n, percent)).distinct()
    pairs = materialize(pairs.join(stars, ["src", "dst"], "left_anti"), "pairs")
    links = links.union(_compared(slim, sets, pairs, n, percent))
    labels = materialize(_labels(links), "labels")

    # Each group is named by the smallest identifier of all its documents.
    if labels.count() <= BROADCAST_ROWS:
        labels = F.broadcast(labels)
    grouped = grouped.join(labels.withColumnRenamed("row", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    names = grouped.where("row = set").groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("sets"))
    named = grouped.select("row", "component", "first_id").join(small_side(names.where("sets > 1").select("component", "component_id"), "names"), "component", "left")
    named = named.select("row", F.coalesce("component_id", "first_id").alias("component_id"))
    return sets.select("row", "doc_id", "n_shingles", "print").join(named, "row", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "print")


def _labels(links: DataFrame) -> DataFrame:
    """``row`` and ``component`` of all rows that have a link."""
    ends = links.select(F.col("src").alias("v")).union(links.select("dst")).distinct()
    return connected_components(ends, links).withColumnRenamed("v", "row")


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group (see ``near_copy_groups``): the one with the smallest identifier."""
    groups = near_copy_groups(docs, n, percent, id_col, text_col)
    return keep_rows(docs, groups.select(F.col("doc_id").alias("id"), "print", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("stays")), id_col, text_col)
