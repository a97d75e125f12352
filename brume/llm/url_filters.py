"""Allow or block pages by URL rules, and by the company that their hosts keep.

The longest rule that fits a URL decides. For the other URLs, trust spreads
from hosts with allowed pages along links, as a personalised PageRank, and
distrust spreads from hosts with blocked pages against the links: a page that
links to a bad host is suspect, one that a bad host links to is not. A host is
blocked where distrust exceeds trust by a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import Staging

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?:href|src)\s*=\s*["']?https?://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for a null URL or one without ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _ruled(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule and its verdict, or null."""
    out = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts, ``source`` to ``target``: those in the pages' HTML, and both ways between a subdomain and its domain."""
    parent = F.regexp_replace("host", r"^[^.]*\.", "")
    hosts = pages.select("host").where("host != ''").distinct()
    two_up = hosts.unionByName(hosts.where(F.col("host").rlike(r"^[^.]+\.[^.]+\.[^.]+\.")).select(parent.alias("host"))).distinct()
    kin = two_up.where(F.col("host").rlike(r"^[^.]+\.[^.]+\.")).select(F.col("host").alias("source"), parent.alias("target"))
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("target"))
    links = links.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
    both = kin.unionByName(kin.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return both.unionByName(links).where("source != target and source != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, staging: Staging, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Trust along the links and distrust against them, per host, as multiples of what a fully seeded lone host has.

    ``seeds``: ``host``, ``trust`` and ``distrust``, each a share of the host's
    pages. Scores are passed on until four steps change none by ``tolerance``.
    """
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next")))
    edges = staging.keep(edges.join(edges.groupBy("kind", "host").agg((F.lit(damping) / F.count("*")).alias("part")), ["kind", "host"]))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0")
    start = scores = staging.keep(start.select("kind", "host", "score"))
    change = 1.0
    while change >= tolerance:
        before = scores
        for _ in range(4):
            sent = scores.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("part")).alias("score"))
            scores = start.unionByName(sent).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = staging.keep(scores)
        both = scores.unionByName(before.withColumn("score", -F.col("score")))
        change = both.groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("change")).agg(F.max("change")).first()[0] or 0.0
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A host that no rule or link reaches is allowed, and so are pages without a
    host. Null HTML has no links. Repeated rows are each judged.
    """
    staging = Staging(pages.sparkSession, "url-filters")
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parts.select("page_id", "host", "path", _ruled(F.col("host"), F.col("path"), rules).alias("by"))
    share = lambda verdict: F.avg(F.when(F.col("by.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread(staging.keep(host_links(parts)), seeds, staging)
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "by.rule",
        F.coalesce("by.verdict", F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
