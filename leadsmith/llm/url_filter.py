"""Judging web addresses by rules, and the other hosts by whom they link with.

A rule allows or blocks the addresses below a host and path.  Addresses that
no rule fits are judged by their host's standing in the link graph.  Trust
starts at hosts whose pages the rules allow and follows the links; distrust
starts at hosts whose pages they block and goes against the links, to those
who point there.  Both are personalised PageRank: a host has what its own
pages earn, and a damped share of what its neighbours have.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged

#: The host of each link that names one; relative links stay on their own host.
LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to this many hosts, what is known of them is sent to every task; more are joined by a shuffle.
BROADCAST_HOSTS = 50_000
#: Parts into which the rows of one host are dealt in that shuffle, and the links of a host in each part.
SALTS, LINKS_PER_PART = 64, 100_000


class Rule(NamedTuple):
    """Fits the addresses of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or NULL; of equally long ones, that of the longer host."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _with_host(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left-join one row per ``host`` to pages, of which one host may have most."""
    if hosts.count() <= BROADCAST_HOSTS:
        return rows.join(F.broadcast(hosts), "host", "left")
    dealt = hosts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, ["host", "salt"], "left").drop("salt")


def standing(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``host, trust, distrust`` of every host in ``seeds`` and ``links``.

    ``seeds`` has ``host, trust, distrust``, each 0 to 1.  ``links`` has
    ``source, target, pages``, the pages of one host that link to another.
    The result is on the seeds' scale: a host without links keeps its own
    values.  A host passes distrust on only in so far as its own pages are not
    trusted, and trust in so far as they are not distrusted.  Steps end when no value changes by more than ``tolerance``;
    their number grows with the logarithm of the hosts at most.

    A host with very many links has them dealt to parts, each of which gets
    the host's value, so that no task has all of them.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "pages").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), "pages"))
    givers = staged(both.groupBy("kind", "giver").agg(
        F.sum("pages").alias("all_pages"), F.ceil(F.count("*") / LINKS_PER_PART).cast("int").alias("parts")), "links", narrow=True)
    arcs = staged(both.join(givers, ["kind", "giver"]).select(
        "kind", "giver", F.pmod(F.xxhash64("taker"), F.col("parts")).cast("int").alias("part"), "taker",
        (F.col("pages") / F.col("all_pages")).alias("share")), "links", narrow=True)
    own = seeds.select("host", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("own"), F.col(other).alias("other"))
        for kind, other in (("trust", "distrust"), ("distrust", "trust"))))))
    linked = both.select(F.col("taker").alias("host"), "kind", F.lit(0.0).alias("own"), F.lit(0.0).alias("other"))
    nodes = staged(own.unionByName(linked).groupBy("kind", "host").agg(
        F.max("own").alias("own"), F.max("other").alias("other")), "links", narrow=True)
    now, change = nodes.withColumn("value", F.col("own")), 1.0
    while change > tolerance and not arcs.isEmpty():
        given = now.join(givers.withColumnRenamed("giver", "host"), ["kind", "host"]).select(
            "kind", F.col("host").alias("giver"), (F.col("value") * (1 - F.col("other"))).alias("value"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        got = arcs.join(given, ["kind", "giver", "part"]).groupBy("kind", F.col("taker").alias("host")).agg(
            F.sum(F.col("share") * F.col("value")).alias("got"))
        value = F.col("own") + damping * F.coalesce("got", F.lit(0.0))
        step = staged(now.join(got, ["kind", "host"], "left").select(
            "kind", "host", "own", "other", value.alias("value"), F.abs(value - F.col("value")).alias("change")), "standing", narrow=True)
        change = step.agg(F.max("change")).first()[0]
        now = step.drop("change")
    return now.groupBy("host").agg(*(F.max(F.when(F.col("kind") == k, F.col("value")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))


def judged(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page with ``url`` and ``html``.

    Without a fitting rule a page is blocked if its host has more distrust
    than trust, and at least as much as an unlinked host with a share of
    ``threshold`` of its pages blocked by rules.  A missing address has an
    empty host, which takes no part in the graph and is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = staged(pages.select(
        "page_id", host.alias("host"), path.alias("path"), F.array_distinct(F.transform(
            F.coalesce(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), F.array().cast("array<string>")),
            lambda h: F.translate(h, UPPER, LOWER))).alias("linked"),
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", "fit.verdict", "linked"), "urls", narrow=True)
    named = found.where("host <> ''")
    seeds = named.groupBy("host").agg(
        F.avg(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    links = named.select(F.col("host").alias("source"), F.explode("linked").alias("target")).where(
        "source <> target").groupBy("source", "target").agg(F.count("*").alias("pages"))
    hosts = staged(standing(seeds, links), "standing", narrow=True)
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold)
    return _with_host(found.drop("linked"), hosts).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
