"""Small odd document tables; all rows are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print long, row int, copies string"


def documents(spark, texts):
    """Rows from (doc_id, text[, source]) with columns whose names operators might use themselves."""
    rows = [(t[0], t[1], "en", t[2] if len(t) > 2 else "s", len(t[1] or ""), 1, 2, "x") for t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def shuffled_words(n, seed, vocabulary=5000):
    """``n`` invented words."""
    import random

    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]
