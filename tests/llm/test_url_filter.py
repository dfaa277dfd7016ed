"""Url parts, longest rules, and trust over a small host graph."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adlens.llm.url_filter import UrlRule, family_links, filter_urls, page_links, spread

RULES = [UrlRule("net", "/", False), UrlRule("example.net", "/en/", True), UrlRule("org", "/fr/", True)]


def judge(spark, rows, rules=RULES, **options):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")
    return [r for _, r in sorted((r.row.page_id, r) for r in filter_urls(pages, rules, **options).collect())]


def test_parts_and_rules(spark):
    # Made-up urls with every kind of odd part.
    cases = {
        "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", True),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", False), "http://notnet": ("notnet", "", None, True),
        "http://b.net": ("b.net", "", None, None), "http://b.net?q=/": ("b.net", "", None, None),
        "http://net/a://b": ("net", "/a://b", "net/", False), "x.org/fr/": ("", "", None, True), "": ("", "", None, True),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", True),
    }
    got = judge(spark, [*[(u, None) for u in cases], (None, None)])
    for r, (url, (host, path, rule, allowed)) in zip(got, cases.items()):
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert allowed is None or r.allowed == allowed, url
    assert (got[-1].host, got[-1].path, got[-1].rule, got[-1].allowed) == ("", "", None, True)


def test_distrust_runs_against_links(spark):
    to = lambda *hosts: "".join(f'<a href="http://{h}/p">x</a> <A HREF=//{h}/q>' for h in hosts)
    good = [("http://good.org/fr/1", to("friend.com"))] * 3
    rows = [("http://bad.net/1", to("bad.net")), ("http://farm.com/1", to("bad.net")), ("http://friend.com/1", to("good.org")),
            ("http://alone.com/1", ""), *good]
    got = {r.host: r for r in judge(spark, rows, margin=0.5)}
    assert not got["farm.com"].allowed and got["friend.com"].allowed and got["alone.com"].allowed
    assert got["friend.com"].trust > 0 == got["farm.com"].trust


def test_edges_and_empty_table(spark):
    pages = spark.createDataFrame([("a.example.org", '<a href="http://X.com"> <a href=//x.com/2>'), ("a.example.org", '<a href="/local">'), ("", None)],
                                  "host string, html string")
    assert [tuple(r) for r in page_links(pages).collect()] == [("a.example.org", "x.com", 2.0)]
    hosts = spark.createDataFrame([(h,) for h in ["a.b.example.org", "b.example.org", "c.d.example.org", "example.org", "org.", "tea.co.uk", "x.co.uk", ".", "uk.x", "a." * 200 + "example.org"]],
                                  "host string")
    up = {("a.b.example.org", "b.example.org"), ("b.example.org", "example.org"), ("c.d.example.org", "example.org")}
    assert sorted((r.src, r.dst) for r in family_links(hosts).collect()) == sorted(up | {(b, a) for a, b in up})
    assert judge(spark, []) == []


def test_equals_plain_power_iteration(spark):
    rng = random.Random(5)
    hosts = [f"h{i}" for i in range(12)]
    edges = {(side, *rng.sample(hosts[:10], 2)): float(rng.randint(1, 5)) for side in ("trust", "distrust") for _ in range(25)}
    edges["trust", "h0", "h11"] = 3.0  # h11 links nowhere
    seeds = {("trust", "h0"): 0.75, ("trust", "h10"): 0.25, ("distrust", "h1"): 1.0}
    out, score = Counter(), dict(seeds)
    for (side, src, _), w in edges.items():
        out[side, src] += w
    for _ in range(20):
        fresh = Counter({k: 0.15 * s for k, s in seeds.items()})
        for (side, src, dst), w in edges.items():
            fresh[side, dst] += 0.85 * score.get((side, src), 0) * w / out[side, src]
        score = fresh
    got = spread(spark.createDataFrame([(*k, w) for k, w in edges.items()], "side string, src string, dst string, weight double"),
                 spark.createDataFrame([(*k, s) for k, s in seeds.items()], "side string, host string, seed double")).collect()
    assert {(r.side, r.host): r.score for r in got if r.score} == pytest.approx({k: s for k, s in score.items() if s})


def test_link_farm_is_blocked_and_neighbours_are_not(spark):
    # A made-up web: six sites that exchange links with a blocked one, and sites that only share its suffix.
    to = lambda *hosts: "".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    farm, shops = [f"farm{i}.com" for i in range(6)], [f"shop{i}.co.uk" for i in range(30)]
    rows = [("http://casino.co.uk/", to(*farm)), *[(f"http://{h}/", to("casino.co.uk")) for h in farm],
            *[(f"http://{h}/", to(shops[i - 1])) for i, h in enumerate(shops)], ("http://news.org/fr/", to(*shops[:3]))]
    got = {r.host: r for r in judge(spark, rows, [*RULES, UrlRule("casino.co.uk", "/", False)])}
    assert {h for h, r in got.items() if not r.allowed} == {"casino.co.uk", *farm}
    assert all(not got[h].distrust for h in shops)
