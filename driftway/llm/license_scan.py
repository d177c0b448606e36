"""Find license notices: fixed phrases, and every text block that holds enough of a notice's words."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.llm.rows import ascii_lower, content_print
from driftway.session import materialize

# Words that stand in a row, and the label that they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices to look for, by label: the sentences by which texts commonly state each license.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-zero": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-name": "Released under the MIT License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This work has been released into the public domain",
}
# Words that name the license: a block without them states another one, however alike the wording. The notices that
# name none are known by their wording alone.
NAMES = {
    "apache": "apache",
    "cc-by": "creative commons attribution",
    "gpl": "gnu general",
    "mit-name": "mit",
    "mpl": "mozilla",
    "public-domain": "public domain",
}
CONTAINED = 0.8  # share of a notice's different words that a block must hold
BLOCK = 32  # a block is so many words and as many before them, so any BLOCK words in a row lie in one block; longer notices have longer blocks


def plain_words(text: Column) -> Column:
    """The text's words, separated and surrounded by one space: runs of letters, digits and signs beyond ASCII."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spelled(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _words_of(text: str) -> list[str]:
    return sorted(set(_spelled(text)))


def _phrase_places(spelled: Column, phrase: str) -> Column:
    """How often the phrase stands in the text, and the word numbers at which it starts first and last: spaces in all that stands before."""
    parts = F.split(spelled, f"(?<= ){phrase}(?= )")
    before = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.char_length(p) - F.char_length(F.replace(p, F.lit(" "))))
    last = F.aggregate(before, F.lit(0), lambda total, n: total + n) + (F.size(before) - 1) * phrase.count(" ")
    found = F.struct(F.size(before).alias("times"), (before[0] - 1).alias("first"), (last - 1).alias("last"))
    return F.when(F.contains(spelled, F.lit(f" {phrase} ")), found)


def _blocks(words: str, size: int, rare: list[str], order: list[str]) -> Column:
    """The blocks of ``size`` words, and as many before them, that hold one of the ``rare`` words or follow such a one.

    Each is given as ``held``: the places in ``order`` of those of its words that stand there, sorted.
    """
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), F.floor(i / size))), lambda b: b.isNotNull())
    near = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda b: F.array(b, b + 1))))

    def held(b: Column) -> Column:
        block = F.slice(words, F.greatest((b - 1) * size, F.lit(0)).cast("int") + 1, F.when(b > 0, 2 * size).otherwise(size))
        known = F.array_distinct(F.filter(block, lambda w: w.isin(order)))
        return F.struct(F.lit(size).alias("size"), F.array_sort(F.transform(known, lambda w: F.array_position(F.lit(order), w).cast("int"))).alias("held"))

    return F.transform(near, held)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, contained: float = CONTAINED,
                  names: Mapping[str, str] = NAMES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the places of the phrases, ``base_labels``, ``labels`` and ``score``.

    A notice is found where a block of the text holds at least ``contained`` of its different words, and all words
    that ``names`` has for its label. Blocks are as long as the notice at least, so whole license texts can be notices.
    To find every such block without comparing all of them, the words of all notices are sorted by how many documents
    have them, rarest first. A matching block must hold one of the notice's first few (the prefix), must have enough
    words of notices, and the first shared word must leave enough words after it, in the notice and in the block, to
    reach the threshold. Only then are the shared words counted.

    ``score`` is 1 if a phrase is found, else the largest share found of any notice that reaches the threshold,
    else 0. Null text counts as empty: no words, no labels. Repeated rows give repeated results.
    """
    spelled = plain_words(F.col(text_col))
    parts = {label: _words_of(text) for label, text in notices.items()}
    vocabulary = sorted({w for words in parts.values() for w in words})

    # How many documents have each word of the notices: one number for each word comes back.
    texts = docs.select(F.array_distinct(F.split(spelled, " ")).alias("words"))
    found = texts.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in found}

    order = sorted({*vocabulary, *(w for name in names.values() for w in _words_of(name))}, key=lambda w: (frequency.get(w, 0), w))
    place_of = {w: i + 1 for i, w in enumerate(order)}

    entries, rare = [], {}
    for label, words in parts.items():
        places = sorted(place_of[w] for w in words)
        need = math.ceil(contained * len(places) - 1e-9)
        size = BLOCK * 2 ** max(0, math.ceil(math.log2(len(_spelled(notices[label])) / BLOCK)))
        named = [place_of[w] for w in _words_of(names.get(label, ""))]
        prefix = places[:len(places) - need + 1]
        rare.setdefault(size, set()).update(order[p - 1] for p in prefix)
        entries += [(p, size, label, i, len(places), need, places, named) for i, p in enumerate(prefix)]
    index = docs.sparkSession.createDataFrame(entries, "word int, size int, label string, place int, n int, need int, words array<int>, names array<int>")
    fewest = min(e[5] for e in entries)

    words = F.slice(F.col("all_words"), 2, F.greatest(F.size("all_words") - 2, F.lit(0)))
    blocks = F.filter(F.concat(*(_blocks("words", size, sorted(those), order) for size, those in rare.items())), lambda b: F.size(b["held"]) >= fewest)
    found = F.array_compact(F.array(*(_phrase_places(F.col("spelled"), p) for p in phrases)))
    base = F.array_compact(F.array(*(F.when(F.contains("spelled", F.lit(f" {p} ")), label) for p, label in phrases.items())))
    scanned = docs.select(F.col(id_col).alias("doc_id"), content_print(F.col(text_col)).alias("print"), spelled.alias("spelled"))
    scanned = scanned.withColumn("all_words", F.split("spelled", " ")).withColumn("words", words)
    scanned = materialize(scanned.select(
        "doc_id", "print", F.when(F.trim("spelled") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        found.alias("found"), F.array_sort(F.array_distinct(base)).alias("base"), blocks.alias("blocks"),
    ).withColumn("row", F.monotonically_increasing_id()), "license-blocks")

    block = scanned.select("row", F.explode("blocks").alias("block")).select("row", "block.size", "block.held")
    probe = block.select("row", "size", "held", F.posexplode("held").alias("at", "word")).join(F.broadcast(index), ["word", "size"])
    left = F.least(F.col("n") - F.col("place"), F.size("held") - F.col("at"))  # words from the shared one on
    shared = F.size(F.array_intersect("held", "words"))
    matches = probe.where(left >= F.col("need")).withColumn("shared", shared).where((F.col("shared") >= F.col("need")) & (F.size(F.array_except("names", "held")) == 0)).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max(F.col("shared") / F.col("n")).alias("share"))

    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("base", F.coalesce("more", none)))
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", F.aggregate("found", F.lit(0).cast("long"), lambda total, p: total + p["times"]).alias("n_base"),
        F.array_min("found.first").cast("long").alias("first_word"), F.array_max("found.last").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
