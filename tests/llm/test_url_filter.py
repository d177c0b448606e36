import os
import re

from driftway.llm.queries import page_verdicts
from driftway.llm.url_filter import RULES, judge_urls


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=(None, None, None))
    return host, path, best[0] and best[0] + best[1], best[2]


def check(rows, urls):
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = expected(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_rules_on_the_pages(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    check(page_verdicts(spark, folder).collect(), dict(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()))


def test_odd_urls_and_models_that_tell_kinds_apart(spark):
    good = [f"https://a{i}.example.net/en/garden/{i}" for i in range(60)]
    bad = [f"http://a{i}.example.net/win-cash-now/{i}" for i in range(60)]
    odd = [None, "", "no scheme", "x://", "HTTP://EXAMPLE.net", "http://Example.NET/En/?a=://b/c", "a\nb://É.net/x#y", "q" * 50_000 + "://n.org/fr/"]
    new = ["https://b.example.xyz/en/garden/7", "https://b.example.xyz/win-cash-now/7"]
    urls = dict(enumerate([*good, *bad, *odd, *new]))
    pages = spark.createDataFrame([(i, u, "x", 3) for i, u in urls.items()], "page_id long, url string, score string, row int")
    got = judge_urls(pages).collect()
    check(got, urls)
    verdict = {r["page_id"]: r["verdict"] for r in got}
    assert [verdict[len(urls) - 2], verdict[len(urls) - 1]] == ["allow", "block"]
    assert judge_urls(pages.limit(0)).count() == 0
