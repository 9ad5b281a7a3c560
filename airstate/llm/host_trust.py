"""Decide which pages to keep by URL rules and by the company their hosts keep.

A page that a rule covers gets the rule's verdict.  For all others the links
between hosts decide: trust flows from hosts with allowed pages along links,
and distrust flows back along links that lead to hosts with blocked pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored

DAMPING = 0.85
# Ranks are settled once this share of them or less came in with the last job.
SETTLED = 1e-3
# Rounds planned as one job before their result is written.
ROUNDS_A_JOB = 6
_KINDS = ("trust", "distrust")

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPER, _ASCII_LOWER)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of the (host, path, verdict) rules that fits, as a struct of
    ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, where the path begins with the
    rule's.  The rules become one expression, so judging needs no join.
    """
    fitting = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """(``source``, ``target``, ``links``) for links in ``html`` to other hosts,
    and between hosts of which one is the other's parent domain."""
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"),
    ).withColumn("target", _lower(F.col("target")))
    hosts = pages.select("host").distinct()
    parent = hosts.select(
        F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("host")
    ).join(hosts, "host")
    parent = parent.select("source", F.col("host").alias("target"))
    family = parent.union(parent.select("target", "source"))
    return (
        linked.union(family)
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and ``distrust`` against them.

    ``seeds`` has ``host`` and the two starting values.  Both spread in one
    join per round, until hardly anything is left to spread.  Hosts that only appear in links begin with nothing.
    """

    def spread(from_: str, to: str, kind: str) -> DataFrame:
        out = links.groupBy(from_).agg(F.sum("links").alias("all"))
        weight = F.col("links") / F.col("all")
        carried = {k: weight if k == kind else F.lit(0.0) for k in _KINDS}
        return links.join(out, from_).select(
            F.col(from_).alias("host"),
            F.col(to).alias("target"),
            *(v.alias(f"pass_{k}") for k, v in carried.items()),
        )

    paths = spread("source", "target", "trust").union(spread("target", "source", "distrust"))
    paths = stored(paths, "host-paths")
    start = seeds.select("host", *((F.col(k) * (1 - DAMPING)).alias(k) for k in _KINDS))
    now, before = start, 0.0
    while True:
        for _ in range(ROUNDS_A_JOB):
            moved = now.join(paths, "host").select(
                F.col("target").alias("host"),
                *((F.col(k) * F.col(f"pass_{k}") * DAMPING).alias(k) for k in _KINDS),
            )
            now = start.union(moved).groupBy("host").agg(*(F.sum(k).alias(k) for k in _KINDS))
        now = stored(now, "host-ranks")
        # Every rank only rises, so the sum tells how much all of them changed.
        total = now.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
        if total - before <= SETTLED * total:
            return now
        before = total


def _share(verdict: str) -> Column:
    """The share of a host's pages that a rule gives this verdict."""
    return F.avg(F.coalesce((F.col("r.verdict") == verdict).cast("double"), F.lit(0.0)))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    Pages that no rule fits are blocked where their host got more distrust
    than trust, else allowed; so are pages without a usable URL.  A host seeds
    both with the shares of its pages that rules allow and block.  Repeated
    rows are each judged.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = parsed.select(
        "page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("r")
    )
    seeds = stored(
        ruled.groupBy("host").agg(
            _share("allow").alias("trust"), _share("block").alias("distrust")
        ),
        "host-seeds",
    )
    ranks = propagate(seeds, stored(host_links(parsed), "host-links"))
    return ruled.join(ranks, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("r.rule").alias("rule"),
        F.coalesce(
            F.col("r.verdict"),
            F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"),
        ).alias("verdict"),
        "trust",
        "distrust",
    )
