"""URL filters: domain and path rules first, then trust spread over the link graph.

Urls that a rule fits get the verdict of the longest such rule.  All others
are judged by their host.  Hosts with allowed pages are trusted seeds, hosts
with blocked pages are distrusted seeds, and two personalised PageRanks run
over the host graph:

* *trust* follows links: what a trusted host links to earns trust;
* *distrust* runs against them: a host that links to blocked hosts earns distrust.

A host is linked to the hosts its pages link to and, more weakly, to its
nearest parent domain and subdomains that have pages, so hosts without links
are judged by their relatives.  All steps are joins and sums over hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import fold_ascii
from adlens.plans.workspace import materialize


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z
    in lower case; empty without ``://`` and for a null url."""
    return fold_ascii(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``struct<rule, allow>`` of the longest rule that fits, or null.  Of equally
    long ones the first in alphabetical order counts."""
    found = F.lit(None).cast("struct<rule: string, allow: boolean>")
    for r in sorted(rules, key=lambda r: (len(r.text), [-ord(c) for c in r.text])):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.allow).alias("allow"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``[src, dst, weight]`` from ``[host, html]``: links to other hosts, counted."""
    urls = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    return (pages.select(F.col("host").alias("src"), F.explode(urls).alias("url"))
            .select("src", url_host(F.concat(F.lit(":"), F.regexp_replace("url", r"\A[^/]*:", ""))).alias("dst"))
            .where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def family_links(hosts: DataFrame) -> DataFrame:
    """``[src, dst, weight]`` from distinct ``[host]``: links of weight one, both
    ways, between a host and the nearest domain above it that is a host too.

    A suffix that many owners share, like ``co.uk``, has no pages and so
    relates none of them.  Names over 253 characters, which no name server
    accepts, have no relatives.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    up = (hosts.where((F.length("host") <= 253) & F.contains("host", F.lit("."))).select(F.col("host").alias("src"), F.explode(above).alias("dst"))
          .join(hosts.select(F.col("host").alias("dst")), "dst")
          .groupBy("src").agg(F.max_by("dst", F.length("dst")).alias("dst")))
    return up.union(up.select("dst", "src")).withColumn("weight", F.lit(1.0))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Personalised PageRank ``[side, host, score]`` on several graphs at once.

    ``edges`` is ``[side, src, dst, weight]``, ``seeds`` is ``[side, host, seed]``
    with seeds that sum to one on each side.  What reaches a host without
    links stays out, so scores sum to at most one.
    """
    out = edges.groupBy("side", "src").agg(F.sum("weight").alias("all"))
    shares = materialize(edges.join(out, ["side", "src"]).select(
        "side", "src", "dst", (F.col("weight") / F.col("all")).alias("share")), "host-links")
    seeds = materialize(seeds, "host-seeds")
    score = seeds.withColumnRenamed("seed", "score")
    for k in range(rounds):
        passed = (score.withColumnRenamed("host", "src").join(shares, ["side", "src"])
                  .select("side", F.col("dst").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
        fresh = seeds.select("side", "host", ((1 - damping) * F.col("seed")).alias("score"))
        score = passed.union(fresh).groupBy("side", "host").agg(F.sum("score").alias("score"))
        if k % 4 == 3 or k == rounds - 1:  # keeps the plan short
            score = materialize(score, "host-scores")
    return score


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", html_col: str = "html",
                margin: float = 1.0) -> DataFrame:
    """``[row, host, path, rule, trust, distrust, allowed]`` for every row of ``pages``.

    ``rule`` is null where no rule fits.  ``trust`` and ``distrust`` are a
    host's scores divided by its share of all pages: one is what a host
    would have if scores followed size.  Without a rule a url is blocked if its
    host's distrust exceeds its trust by ``margin``.  Null urls and urls
    without a host have neither and are allowed.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parts = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = materialize(
        judged.where("host != ''").groupBy("host").agg(
            F.count(F.lit(1)).alias("pages"), F.count_if(F.col("fit.allow")).alias("trust"),
            F.count_if(~F.col("fit.allow")).alias("distrust")), "hosts")
    total = hosts.agg(*[F.sum(c).alias(c) for c in ("pages", "trust", "distrust")]).first()
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), (F.col(s) / float(total[s] or 1)).alias("seed"))
                               for s in ("trust", "distrust")]))
    seeds = hosts.select("host", sides).where("seed > 0").select("side", "host", "seed")
    links = page_links(pages.select(host.alias("host"), F.col(html_col).alias("html"))).union(family_links(hosts.select("host")))
    forward = links.select(F.lit("trust").alias("side"), "src", "dst", "weight")
    backward = links.select(F.lit("distrust").alias("side"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    scores = spread(materialize(forward.union(backward), "host-edges"), seeds)
    share = F.col("pages") / float(total["pages"] or 1)
    of = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("score"))), F.lit(0.0))
    per_host = (hosts.select("host", "pages").join(scores, "host", "left").groupBy("host", "pages")
                .agg(of("trust").alias("t"), of("distrust").alias("d"))
                .select("host", (F.col("t") / share).alias("trust"), (F.col("d") / share).alias("distrust")))
    known = judged.join(per_host, "host", "left")
    by_host = F.coalesce(F.col("distrust") - F.col("trust") <= margin, F.lit(True))
    return known.select("row", "host", "path", F.col("fit.rule").alias("rule"), "trust", "distrust",
                        F.coalesce(F.col("fit.allow"), by_host).alias("allowed"))
