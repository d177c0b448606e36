"""Edited passages of test items against a plain alignment of every text with every item."""

import random

from driftway.llm.decontamination import leaked_items
from tests.llm.data import documents, shuffled_words


def best_score(text, item):
    """Equal words in a row of edits, each of which costs 1."""
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        new = [0]
        for i, other in enumerate(text):
            new.append(max(0, row[i] + (1 if word == other else -1), row[i + 1] - 1, new[i] - 1))
        row, best = new, max(best, *new)
    return best


def edit(words, share, r):
    """Change, drop or add a word at ``share`` of all places."""
    out = []
    for word in words:
        kind = r.choice(["change", "change", "drop", "add"]) if r.random() < share else "keep"
        out += {"change": ["changed"], "drop": [], "add": ["added", word], "keep": [word]}[kind]
    return out


def test_all_edited_passages_that_score_enough(spark):
    # The texts are made up for the test. Few different words, so that items share pairs with many texts.
    r = random.Random(3)
    items = {i: shuffled_words(r.choice([16, 24, 40, 60, 120]), i, 300) for i in range(12)}
    texts = {}
    for i, item in items.items():
        for n, share in enumerate([0.1, 0.2, 0.33, 0.5]):
            texts[10 * i + n] = [*shuffled_words(40, 1000 + i, 300), *edit(item, share, r), *shuffled_words(40, 2000 + i, 300)]
        texts[10 * i + 4] = [*shuffled_words(30, i, 400), *("changed" if k % 3 == 2 else w for k, w in enumerate(item))]
    want = {(d, i) for d, text in texts.items() for i, item in items.items() if best_score(text, item) >= min(len(item) / 2, 13)}
    assert len(want) > 30
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id int, text string")
    found = leaked_items(documents(spark, [(d, " ".join(text)) for d, text in texts.items()]), table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want
