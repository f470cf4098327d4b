"""URL filter: rules for hosts and paths, and trust that spreads over links between hosts.

Where no rule fits a page, its host's standing decides. Trust starts at hosts with pages
that a rule allows and follows links; distrust starts at hosts with blocked pages and runs
against them, to those who link there. Both are personalised PageRanks. Hosts are linked by
hyperlinks and by being parent and child in the domain name system.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.session import staged

from .corpus import read_table

DAMPING = 0.85
TOLERANCE = 0.01  # how far the ranks of all hosts together may be from their final values; they sum to 1 at most
STAGE_EVERY = 5
BLOCK_FROM = 0.75
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and a path ('example.org/es/'); it covers subdomains and longer paths."""

    place: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.place.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


RULES = (
    UrlRule("org/", True),
    UrlRule("example.org/es/", False),
    UrlRule("example.org/en/1", False),
    UrlRule("com/fr/", True),
    UrlRule("com/de/", False),
)


def with_place(pages: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``pages`` with host, path, and the longest fitting rule (null if none) with its verdict.

    Null urls and urls without '://' have empty hosts and paths.
    """
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    pages = pages.withColumns({
        "host": F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER),
        "path": F.regexp_extract(url, pattern, 2),
    })
    fitting = [
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place).alias("place"), F.lit(r.allow).alias("allow")))
        for r in sorted(rules, key=lambda r: -len(r.place))
    ]
    found = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<place:string,allow:boolean>")
    return pages.withColumn("_rule", found).withColumns({"rule": F.col("_rule.place"), "allowed": F.col("_rule.allow")}).drop("_rule")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between hosts: hyperlinks, and host to parent domain and back."""
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target"))
    linked = linked.select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target")).distinct()
    linked = staged(linked, "hyperlinks")
    hosts = pages.select("host").distinct().unionByName(linked.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    # every suffix of two labels or more is a domain on the way up: a.b.c.d -> b.c.d -> c.d
    steps = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("labels") - 2, F.lit(1))),
        lambda i: F.struct(
            F.array_join(F.slice("labels", i, F.size("labels")), ".").alias("child"),
            F.array_join(F.slice("labels", i + 1, F.size("labels")), ".").alias("parent"),
        ),
    )
    family = hosts.withColumn("labels", labels).where(F.size("labels") > 2).select(F.explode(steps).alias("s"))
    family = family.select("s.child", "s.parent").distinct()
    up = family.select(F.col("child").alias("source"), F.col("parent").alias("target"))
    down = family.select(F.col("parent").alias("source"), F.col("child").alias("target"))
    return linked.unionByName(up).unionByName(down).where("source <> target and source <> '' and target <> ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from ``seeds`` (host, trust, distrust; each sums to 1).

    Trust follows links, distrust goes against them. Both run in one chain of joins, told
    apart by ``kind``. Rank that reaches a host without links on is lost, which lowers all
    hosts alike. Each round leaves ``DAMPING`` of the change of the one before at most, which
    tells how many it takes to come within ``tolerance`` of the final ranks on any graph.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"))
    )
    degrees = ways.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    ways = staged(ways.join(degrees, ["kind", "host"]), "ways")
    start = staged(
        seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "rank"))
        .where("rank > 0"), "seeds",
    )
    ranks = start
    for step in range(1, ceil(log(tolerance) / log(DAMPING)) + 1):
        moved = ranks.join(ways, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (F.lit(DAMPING) * F.col("rank") / F.col("degree")).alias("rank")
        )
        back = start.select("kind", "host", (F.lit(1 - DAMPING) * F.col("rank")).alias("rank"))
        ranks = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STAGE_EVERY == 0:
            ranks = staged(ranks, "ranks")

    def of(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)

    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judged(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, block_from: float = BLOCK_FROM) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, host, path, rule, verdict, trust, distrust.

    A page without a fitting rule is blocked if distrust makes up ``block_from`` or more of
    its host's rank, and allowed otherwise, also when nothing is known of the host.
    """
    placed = with_place(pages.select("page_id", "url", "html"), rules)
    allowed, blocked = (F.count_if(F.col("allowed") == x) for x in (True, False))
    counts = placed.groupBy("host").agg(allowed.alias("trust"), blocked.alias("distrust")).where("host <> ''")
    sums = counts.agg(F.sum("trust"), F.sum("distrust")).first()
    share = [F.col(c) / F.lit(float(total or 1)) for c, total in zip(("trust", "distrust"), sums, strict=True)]
    seeds = counts.select("host", share[0].alias("trust"), share[1].alias("distrust"))
    standing = spread(host_links(placed), seeds)
    known = placed.drop("html", "url").join(standing, "host", "left").na.fill(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") > 0) & (F.col("distrust") >= block_from * (F.col("trust") + F.col("distrust")))
    verdict = F.when(F.coalesce("allowed", ~bad), "allow").otherwise("block")
    return known.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return judged(read_table(spark, folder, "pages"))
