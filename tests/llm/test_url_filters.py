"""Verdicts against a plain reading of the rules, and exactness of the cascade."""

import random

import pytest
from pyspark.sql import functions as F

from possum.llm.queries import URL_RULES
from possum.llm.url_filters import FilterCascade, judge_urls


def plain(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, "allow")))


URLS = [
    None, "", "no url", "http://", "http://org", "http://org/", "http://a.ORG/x?y=/es/", "http://example.org/es/1",
    "https://m.example.org/en/12#t", "https://badexample.org/en/12", "//x.com/de/", "a://b.com/de/://c.com/fr/",
    "http://x.com?/de/", "http://x.com/de/\nq", "http://x.com/de", "http://İ.com/fr/a", "http://...org/", "http://com/fr/" + "a" * 9000,
    "http://x.net/de/", "http://x.com/de/", "http://x.com/de/",
]
MORE_RULES = URL_RULES + [(f"h{i}.org", f"/{i % 7}", "block" if i % 3 else "allow") for i in range(200)] + [("net", "", "block")]


@pytest.mark.parametrize("rules", [URL_RULES, MORE_RULES])
def test_equals_a_plain_reading(spark, rules):
    draw = random.Random(3)
    urls = URLS + [f"http://{draw.choice(['', 'a.'])}h{draw.randrange(400)}.org/{draw.randrange(9)}/{i}" for i in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_rules_or_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert judge_urls(pages, none).first().asDict() == {"url": "http://a.org/", "host": "a.org", "path": "/", "rule": None, "verdict": "allow"}
    assert judge_urls(pages.limit(0), none).collect() == []


def test_membership_is_exact_for_the_whole_universe(spark):
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 11 == 0).alias("listed"))
    cascade = FilterCascade.of(universe)
    assert universe.where(cascade.holds(F.col("key")) != F.col("listed")).count() == 0
    assert len(cascade.levels) > 1
