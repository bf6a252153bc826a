"""URL filtering: listed rules first, and for all other pages a judgement spread over links.

Rules name a host and a path prefix. What they say about a host's pages seeds two rankings of the
host graph, both personalised PageRank: trust flows along links from hosts with allowed pages, and
distrust flows against them, from hosts with blocked pages to those that link there. A page without
a rule is blocked if its host's distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

DAMPING = 0.85
THRESHOLD = 0.5
TOLERANCE = 1e-3
PRECISION = 1e-9

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no `://`."""
    url, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and rules: for every host, the rules for it or a domain above it, longest first."""
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"),
        "path", "verdict").alias("rule"))
    return hosts.select("host", F.explode(domains).alias("domain")).join(rules, "domain").groupBy(
        "host").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and share: the links between different hosts, as shares of the source's."""
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select("host", target.alias("target")).select(
        F.col("host").alias("source"), ascii_lower(F.col("target")).alias("target"))
    return links.where("source != '' AND source != target").groupBy("source", "target").count()


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host that a seed reaches.

    `seeds` has host, trust and distrust from 0 to 1. Each round passes `DAMPING` of what a host
    received on: trust in shares over the links it has, distrust in shares over the links it gets.
    Nothing is dropped, since many small amounts can add up at one host. Rounds end when all that is
    still to come moves no score by more than `TOLERANCE` and none across `THRESHOLD`; an amount
    below `PRECISION` counts as nothing. Each round is written to the shared folder, so none is
    computed twice.
    """
    given = links.groupBy("source").agg(F.sum("count").alias("total"))
    got = links.groupBy("target").agg(F.sum("count").alias("total"))
    flows = materialize(
        links.join(given, "source").select(
            F.lit("trust").alias("kind"), F.col("source").alias("host"),
            F.col("target").alias("next"), (DAMPING * F.col("count") / F.col("total")).alias("share"))
        .unionByName(links.join(got, "target").select(
            F.lit("distrust").alias("kind"), F.col("target").alias("host"),
            F.col("source").alias("next"),
            (DAMPING * F.col("count") / F.col("total")).alias("share"))), "host_flows")
    scores = seeds.select("host", F.explode(F.map_from_arrays(
        F.array(F.lit("trust"), F.lit("distrust")), F.array("trust", "distrust"))
    ).alias("kind", "mass")).where("mass > 0").withColumn("moving", F.col("mass"))
    linked = not flows.isEmpty()
    while linked and not _settled(scores):
        moved = scores.where("moving > 0").join(flows, ["kind", "host"]).groupBy(
            "kind", F.col("next").alias("host")).agg(
            F.sum(F.col("moving") * F.col("share")).alias("mass"))
        scores = materialize(
            scores.withColumn("moving", F.lit(0.0)).unionByName(
                moved.withColumn("moving", F.col("mass"))).groupBy("host", "kind").agg(
                F.sum("mass").alias("mass"), F.sum("moving").alias("moving")), "host_round")
    return _by_host(scores)


def _by_host(scores: DataFrame) -> DataFrame:
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0))
    return scores.groupBy("host").agg(mass("trust").alias("trust"), mass("distrust").alias("distrust"))


def _settled(scores: DataFrame) -> bool:
    """Whether what is still moving can change no verdict, wherever it goes."""
    moving = {r["kind"]: r["moving"] * DAMPING / (1 - DAMPING)
              for r in scores.groupBy("kind").agg(F.sum("moving").alias("moving")).collect()}
    if sum(moving.values()) <= PRECISION:
        return True
    return sum(moving.values()) <= TOLERANCE and _by_host(scores).where(
        (F.col("distrust") - F.col("trust")).between(
            THRESHOLD - moving.get("distrust", 0.0), THRESHOLD + moving.get("trust", 0.0))).isEmpty()


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """Judge every page of `pages` (`key`, url, html) by `rules` (host, path, verdict).

    Returns `key`, host, path, rule (the longest that fits, or null), verdict (allow or block), and
    the trust and distrust of the host. A rule fits its host and all below it where the path starts
    with the rule's. Null urls have an empty host, which no rule fits and no link reaches, and are
    allowed. Repeated rows are judged each; `rules` must not repeat a host and path.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rules_of = materialize(rules_by_host(parsed.select("host").distinct(), rules), "host_rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    judged = parsed.join(rules_of, "host", "left").withColumn("found", F.get(fitting, F.lit(0)))
    judged = judged.select(key, "host", "path", F.col("found.rule").alias("rule"),
                           F.col("found.verdict").alias("listed"))

    share = lambda verdict: F.avg(F.when(F.col("listed") == verdict, 1.0).otherwise(0.0))
    seeds = materialize(judged.where("host != ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust")), "host_seeds")
    scores = materialize(spread(seeds, host_links(pages.select("html", host.alias("host")))),
                         "host_scores")
    bad = F.coalesce(F.col("distrust") - F.col("trust") >= THRESHOLD, F.lit(False))
    return judged.join(scores, "host", "left").select(
        key, "host", "path", "rule",
        F.coalesce("listed", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
