"""Web addresses: rules against plain Python, the link graph against repeated matrix products."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest

from leadsmith.llm import queries, url_filter
from leadsmith.llm.url_filter import Rule

PAGES = "page_id long, url string, html string, host string, trust string, salt string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash", "clash", "clash") for i, (u, h) in enumerate(rows)], PAGES)


def _rule(url, rules):
    """The host, the path and the longest fitting rule of an address."""
    if "://" not in (url or ""):
        host = path = ""
    else:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_rule_wins(spark):
    hosts = ["com", "EXAMPLE.com", "www.example.com", "m.www.example.com", "notexample.com", "a.net", "net", "org", "x.com:80", ""]
    rows = [(f"{s}://{h}{p}", None) for s, h, p in itertools.product(
        ["http", "https"], hosts, ["", "/", "/en/", "/en/x?y=/es/", "/EN/", "/es/1#a", "/fr", "/fr/", "?a=://b.com/", "#x"])]
    rows += [(None, None), ("", None), ("no address", "<a href='//x.org'>"), ("a://b://c.net/es/", ""), ("http://ä.net/fr/\n", None)]
    got = {r.page_id: (r.host, r.path, r.rule) + ((r.verdict,) if r.rule else (None,))
           for r in url_filter.judged(_pages(spark, rows), queries.URL_RULES).collect()}
    assert got == {i: _rule(u, queries.URL_RULES) for i, (u, _) in enumerate(rows)}


def _standing(seeds, links, steps=200, damping=0.85):
    """Trust follows the links, distrust goes against them."""
    hosts = sorted({*seeds, *(h for l in links for h in l[:2])})
    out = []
    for k in range(2):
        share = np.zeros((len(hosts), len(hosts)))
        for a, b, n in links:
            giver, taker = (a, b) if k == 0 else (b, a)
            share[hosts.index(taker), hosts.index(giver)] += n
        share /= np.maximum(share.sum(0), 1)
        own, other = (np.array([seeds.get(h, (0, 0))[i] for h in hosts], float) for i in (k, 1 - k))
        value = own
        for _ in range(steps):
            value = own + damping * share @ (value * (1 - other))
        out.append(value)
    return {h: (out[0][i], out[1][i]) for i, h in enumerate(hosts)}


def test_standing_matches_matrix_products(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LINKS_PER_PART", 2)  # so that most hosts have their links in several parts
    rng = np.random.default_rng(3)
    seeds = {f"h{i}": (float(i % 3 == 0), float(i % 5 == 1) / 2) for i in range(12)}
    links = {(f"h{a}", f"h{b}"): int(n) for a, b, n in rng.integers(0, 15, (25, 3)) + [0, 0, 1] if a < b}
    links |= {("h1", f"h{i}"): 1 for i in range(2, 15)}
    want = _standing(seeds, [(*k, n) for k, n in links.items()])
    got = url_filter.standing(spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, trust double, distrust double"),
                              spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, pages long"),
                              tolerance=0.05)
    assert {r.host: (pytest.approx(r.trust, abs=1e-6), pytest.approx(r.distrust, abs=1e-6)) for r in got.collect()} == want


@pytest.mark.parametrize("most", [0, 50_000])
def test_hosts_that_link_to_blocked_ones_are_blocked(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "BROADCAST_HOSTS", most)
    link = '<p>x</p><A class="b" HREF="https://{}/page?x#y">there</A> <a href="/home">home</a>'.format
    rows = [("http://bad.example/1", None), ("http://farm.example/1", link("BAD.example")), ("http://farm.example/2", link("bad.example")),
            ("http://good.example/", link("fine.example") + link("bad.example")), ("http://fine.example/", "<a href=//good.example>"),
            ("http://alone.example/", "<a>no link</a><a href='mailto:a@bad.example'>")]
    rules = [Rule("bad.example", "", "block"), Rule("good.example", "/", "allow")]
    got = {(r.host, r.verdict) for r in url_filter.judged(_pages(spark, rows), rules, threshold=0.25).collect()}
    assert got == {("bad.example", "block"), ("farm.example", "block"), ("good.example", "allow"), ("fine.example", "allow"), ("alone.example", "allow")}


def test_no_pages_and_no_rules(spark):
    assert url_filter.judged(_pages(spark, []).limit(0), queries.URL_RULES).count() == 0
    assert [r.verdict for r in url_filter.judged(_pages(spark, [("http://a.b/", None)] * 2), []).collect()] == ["allow"] * 2


def test_addresses_of_stored_pages(spark, sf001):
    pages = {r.page_id: r.url for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    got = queries.judged_urls(spark, sf001).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == {i: _rule(u, queries.URL_RULES)[:3] for i, u in pages.items()}
    assert all(r.verdict == (_rule(pages[r.page_id], queries.URL_RULES)[3] or r.verdict) for r in got) and {r.verdict for r in got} == {"allow", "block"}
