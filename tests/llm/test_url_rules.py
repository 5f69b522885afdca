"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from cohortlens.llm.url_rules import UrlRule, judge_urls

RULES = [
    UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"), UrlRule("block", "a.org", "/fr"), UrlRule("block", "shop", "/Sale"),
]
URLS = [
    "http://x.example.net/en/1?q=/de/", "http://EXAMPLE.net/en", "http://net/", "http://net", "http://notnet/", "http://a.net?x",
    "https://example.com/de/#x", "https://myexample.com/de/", "https://example.com/DE/", "http://a.org/french", "http://b.a.org/fr/x",
    "http://z.org/fr/://y.net/", "ftp://shop/Sales", "http://shop/sale", "nothing", "", None, "http://", "http://a b\n.net/x\ny",
    "http://example.net:80/en/", "HTTP://É.NET/",
]


def expected(url, rules=RULES):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return url, host, path, best and best.name, best.verdict if best else "allow"


def test_matches_trying_all_rules(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string").withColumn("host", F.lit(3))
    found = judge_urls(pages, RULES)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(expected, URLS), key=str)
    assert urlsplit(URLS[0]).path == expected(URLS[0])[2]


def test_no_rules_or_rows(spark):
    pages = spark.createDataFrame([("http://a/",)], "url string")
    assert [tuple(r) for r in judge_urls(pages, [], default="block").collect()] == [("http://a/", "a", "/", None, "block")]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_long_list_and_long_urls(spark):
    """100,000 rules on nested hosts and paths; working names of the input stay."""
    rules = [UrlRule("block" if n % 3 else "allow", f"h{n % 50_000}.example", f"/p{n % 7}" if n < 50_000 else "/") for n in range(100_000)]
    urls = [f"https://www.h{n * 97}.example/p{n % 7}/x" for n in range(40)] + ["http://h5.example/" + "a/" * 500_000, "http://example/"]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, _rule int")
    judged = judge_urls(pages, rules)
    assert len(judged._jdf.queryExecution().optimizedPlan().toString()) < 10_000
    found = {tuple(r) for r in judged.select("url", "host", "path", "rule", "verdict").collect()}
    assert found == {expected(u, rules) for u in urls}
    assert judged.filter("_rule = 1").count() == len(urls)
