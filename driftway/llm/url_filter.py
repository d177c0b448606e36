"""Judge URLs by host rules, and the rest by the ratio of two character language models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftway.llm.rows import ascii_lower
from driftway.session import materialize

# (host, path, verdict); a rule holds for the host and its subdomains where the path starts with its path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
ORDER = 3  # characters seen before the one that is predicted
# Letters, ten digits as one, a start mark and seven signs; all else is "~". Grams of ORDER + 1 of them are at
# most 36 ** 4, but only URL-like ones occur: the table is broadcast below GRAMS rows and joined by shuffle above.
SIGNS = "./-_?=&"
GRAMS = 400_000
CUTS = 1_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for at, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(start))
        rule, verdict = F.when(fits, at + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """Each character of a URL with up to ORDER before it, as one string ``gram`` whose last character is the one predicted."""
    spelled = F.regexp_replace(F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0"), f"[^a-z0{SIGNS.replace('-', '')}-]", "~")
    spelled = F.concat(F.lit("^" * ORDER), spelled, F.lit("$"))
    places = F.sequence(F.lit(1), F.char_length(spelled) - ORDER)
    return urls.select(*keep, F.explode(F.transform(places, lambda i: F.substring(spelled, i, F.lit(ORDER + 1)))).alias("gram"))


def character_models(labelled: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: how much likelier its last character is in allowed than in blocked URLs, as a logarithm.

    Each model mixes all orders from none to ORDER characters of context. A context gives its own counts the more
    weight the more often it was seen and the fewer different characters followed it (Witten-Bell smoothing).
    """
    counts = materialize(_grams(labelled, "verdict").groupBy("gram").agg(*(
        F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block"))), "grams")
    table = counts.select("gram")
    for v in ("allow", "block"):
        table = table.withColumn(v, F.lit(1.0 / (len(SIGNS) + 30)))
    for n in range(ORDER + 1):
        context, suffix = F.expr(f"substring(gram, {ORDER + 1 - n}, {n})"), F.expr(f"right(gram, {n + 1})")
        seen = counts.groupBy(suffix.alias("suffix")).agg(F.sum("allow").alias("allow_n"), F.sum("block").alias("block_n"))
        around = seen.groupBy(F.expr(f"substring(suffix, 1, {n})").alias("context")).agg(*(
            e for v in ("allow", "block") for e in (F.sum(f"{v}_n").alias(f"{v}_all"), F.count(F.when(F.col(f"{v}_n") > 0, 1)).alias(f"{v}_kinds"))))
        table = table.withColumns({"suffix": suffix, "context": context}).join(seen, "suffix").join(around, "context")
        for v in ("allow", "block"):
            mixed = (F.col(f"{v}_n") + F.col(f"{v}_kinds") * F.col(v)) / (F.col(f"{v}_all") + F.col(f"{v}_kinds"))
            table = table.withColumn(v, F.when(F.col(f"{v}_all") > 0, mixed).otherwise(F.col(v)))
        table = table.select("gram", "allow", "block")
    return table.select("gram", F.ln(F.col("allow") / F.col("block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    A URL that a rule fits gets the rule's verdict. These URLs also train the two models, four fifths of them for
    the counts and one fifth for the threshold. ``score`` is the mean of the models' log ratio over a URL's
    characters, so long URLs are judged like short ones; a URL without a rule is allowed from the threshold up.
    The threshold makes the fewest errors when allowed and blocked URLs weigh the same.

    A null URL or one without ``://`` has an empty host and path and is judged as an empty URL. If rules allow no
    URL or block none, nothing can be compared: scores are 0 and all other URLs are allowed. Repeated rows stay.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "verdict": verdict, "row": F.monotonically_increasing_id()})
    urls = materialize(urls, "urls")

    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    labelled = urls.where("verdict is not null")
    fit = labelled.where(~held_out)
    both = fit.agg(F.count_distinct("verdict")).first()[0] == 2
    models = materialize(character_models(fit if both else fit.limit(0)), "url-models")
    if models.count() <= GRAMS:
        models = F.broadcast(models)
    # A URL's characters lie in one partition, so they are summed before the exchange.
    scores = _grams(urls, "row").join(models, "gram", "left").groupBy("row").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))
    scored = materialize(urls.join(scores, "row"), "url-scores")

    cut = F.least(F.greatest(F.floor((F.col("score") + 5) * (CUTS / 10)), F.lit(0)), F.lit(CUTS))
    tested = scored.where(held_out & F.col("verdict").isNotNull()).groupBy(cut.alias("cut")).agg(*(
        F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")))
    below, whole = Window.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    errors = F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole) + 1 - F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole)
    best = tested.select("cut", F.when((F.sum("allow").over(whole) > 0) & (F.sum("block").over(whole) > 0), errors).alias("errors")).where("errors is not null").orderBy("errors", "cut").first() if both else None
    threshold = best["cut"] * 10 / CUTS - 5 if best else 0.0
    judged = F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")
