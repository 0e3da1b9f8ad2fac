"""URL parts and rules against plain code; host reputations and their bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries, reputation
from salesmart.llm.reputation import Rule

URLS = ["http://A.Example.ORG/es/1?x=/en/#y", "https://example.org/en/12", "https://notexample.org/en/12", "HTTP://b.com/fr/x", "x://com/de/",
        "http://com?q=/de/", "http://c.net", "no host", "", None, "a://b://c/d", "http://É.com/de/é#", "http://x.example.org/en/2", "http:///p", "//x.org/"]


def plain(url: str | None, rules) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(str(r)), default=None)
    return host, path, best and str(best), best.verdict if best else "allow"


def test_parts_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumns({"host": F.lit(1), "bad": F.lit(2)})
    outcomes = spark.createDataFrame([], "host string, bad boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in reputation.judge(pages, outcomes, queries.URL_RULES).collect()}
    assert got == {i: plain(u, queries.URL_RULES) for i, u in enumerate(URLS)}
    assert reputation.judge(pages.limit(0), outcomes, queries.URL_RULES).collect() == []


def test_domains(spark):
    hosts = {"a.b.co.uk": ("b.co.uk", "co.uk"), "b.org": ("b.org", "org"), "x.y.b.org": ("b.org", "org"), "localhost": ("localhost",) * 2, "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    for r in df.select("h", reputation.domain_of(F.col("h")), reputation.suffix_of(F.col("h"))).collect():
        assert tuple(r)[1:] == hosts[r["h"]]


@pytest.mark.parametrize(("a", "b"), [(1, 1), (2, 5), (0.3, 0.9), (50, 200), (5000, 20000)])
def test_beta_against_draws(a, b):
    drawn = np.random.default_rng(0).beta(a, b, 200_000)
    for x in (0.05, 0.2, 0.5, 0.9):
        assert reputation.beta_cdf(x, a, b) == pytest.approx((drawn < x).mean(), abs=0.005)
    assert reputation.beta_cdf(reputation.beta_quantile(0.05, a, b), a, b) == pytest.approx(0.05, abs=1e-6)


def test_hosts_are_shrunk_to_their_surroundings(spark):
    # Made-up outcomes: a host with many bad pages, one with a single bad page among good
    # neighbours, and hosts without labels beside bad and good neighbours.
    pages = [("bad.net", True)] * 90 + [("bad.net", False)] * 10 + [("one.good.org", True)]
    pages += [(f"h{i}.good.org", i == 0) for i in range(60)] + [(f"h{i}.farm.com", i > 0) for i in range(60)]
    pages += [("new.good.org", None), ("new.farm.com", None)] + [(f"d{i}.com", False) for i in range(40)]
    got = {r["host"]: r for r in reputation.host_reputations(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert len(got) == len({h for h, _ in pages})
    assert got["bad.net"]["bound"] > 0.7 and got["bad.net"]["n"] == 100
    assert got["one.good.org"]["share"] < 0.5 < got["new.farm.com"]["share"]
    assert got["new.good.org"]["share"] < 0.2
    assert all(0 <= r["bound"] <= r["share"] <= 1 for r in got.values())
    urls = spark.createDataFrame([(1, "http://bad.net/x"), (2, "http://one.good.org/"), (3, "http://bad.net/ok/1")], "page_id long, url string")
    outcomes = spark.createDataFrame(pages, "host string, bad boolean")
    judged = {r["page_id"]: (r["verdict"], r["rule"]) for r in reputation.judge(urls, outcomes, [Rule("allow", "net", "/ok/")]).collect()}
    assert judged == {1: ("block", None), 2: ("allow", None), 3: ("allow", "net/ok/")}


def test_outcomes_of_pages(spark):
    pages = spark.createDataFrame([("http://a.com/en/7.html?x=8",), ("http://a.com/en/7/",), ("http://b.com/9#top",), ("http://b.com/",), (None,)], "url string")
    labels = spark.createDataFrame([(7, 1, 1), (9, 1, 0), (9, 1, 0), (8, 0, 0)], "doc_id long, quality int, toxic int")
    got = sorted(queries.page_outcomes(pages, labels).collect(), key=str)
    assert [tuple(r) for r in got] == [("", None), ("a.com", True), ("a.com", True), ("b.com", False), ("b.com", None)]
