"""Url parts, rules and host reputations; all hosts, pages and texts are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import url_filter
from tidewater.llm.url_filter import ALLOW, BLOCK, Rule

RULES = [Rule(ALLOW, "org"), Rule(BLOCK, "a.org", "/es/"), Rule(BLOCK, "a.org", "/en/1"), Rule(BLOCK, "com", "/de/")]
URLS = {
    "https://WWW.A.org/es/9?x=/": ("www.a.org", "/es/9", "a.org/es/", BLOCK),
    "http://a.org/en/12#y": ("a.org", "/en/12", "a.org/en/1", BLOCK),
    "http://ba.org/es/": ("ba.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://x.org": ("x.org", "", None, ALLOW),
    "http://x.com?u=http://y.org/": ("x.com", "", None, ALLOW),
    "x://y.com/de/http://z.org/": ("y.com", "/de/http://z.org/", "com/de/", BLOCK),
    "//a.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "http://Ä.NET\n/a\nb": ("Ä.net\n", "/a\nb", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_parts_and_rules(spark):
    rows = [(i, u, "clash", 1) for i, u in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, n int")
    nothing = spark.createDataFrame([], "host string, bad boolean")
    found = url_filter.judge(pages, RULES, nothing).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == list(URLS.values())[r.page_id]
    assert url_filter.judge(pages.limit(0), RULES, nothing).count() == 0


def test_probability_equals_the_binomial_sum():
    for a, b, limit in [(1, 1, 0.3), (3, 9, 0.5), (40, 2, 0.9), (2, 500, 0.01), (3000, 2900, 0.5), (9000, 10, 0.5)]:
        n = a + b - 1  # a beta variable exceeds the limit as often as n draws have fewer than a hits
        logs = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(limit) + (n - j) * math.log1p(-limit)
                for j in range(a)]
        found = url_filter.beta_above(np.array([float(a)]), np.array([float(b)]), limit)[0]
        assert found == pytest.approx(sum(map(math.exp, logs)), abs=1e-9)


def test_hosts_are_judged_by_their_pages_and_their_domain(spark):
    rows = [(f"h{i}.good.com", False) for i in range(40) for _ in range(9)] + [(f"h{i}.good.com", True) for i in range(40)]
    rows += [(f"s{i}.farm.com", j > 0) for i in range(30) for j in range(12)] + [("lone.net", True), ("big.co.uk", True)] + [("big.co.uk", True)] * 40
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    hosts = ["h1.good.com", "s1.farm.com", "new.farm.com", "new.good.com", "lone.net", "big.co.uk", "other.co.uk", ""]
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in hosts], "page_id string, url string")
    found = {r.host: r for r in url_filter.judge(pages, [], outcomes).collect()}
    assert {h for h, r in found.items() if r.verdict == BLOCK} == {"s1.farm.com", "new.farm.com", "big.co.uk"}
    assert found["new.good.com"].bad_share < 0.3 < found["other.co.uk"].bad_share < found["big.co.uk"].bad_share
    assert found["new.farm.com"].bad_share > 0.7 and found["lone.net"].verdict == ALLOW  # one bad page proves little


def test_outcomes_of_pages_whose_article_is_labelled(spark):
    article = "<html><nav>Menu</nav><article class='a'><h1>One</h1><p>One <b>fish</b> &amp; two\nfish.</p></article></html>"
    pages = spark.createDataFrame([("http://a.com/1", article), ("http://b.com/1", article.replace("fish", "cats")), ("http://c.com/", None),
                                   (None, article), ("http://d.com", "<article></article>")], "url string, html string")
    docs = spark.createDataFrame([(1, "One fish & two fish."), (2, "One fish  two fish"), (3, "one cats & two cats"), (4, None), (5, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, None), (3, 0, 0), (4, 0, 1), (9, 0, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    found = url_filter.page_outcomes(pages, docs, labels)
    assert sorted(map(tuple, found.collect())) == [("", True), ("a.com", True)]
    assert found.where(F.col("host") == "b.com").isEmpty()
