"""Judge page urls by host and path rules, and other hosts by the link graph around them.

Pages that a rule allows or blocks make their hosts seeds. Trust spreads from the allowed
seeds along links (personalised PageRank); distrust spreads from the blocked seeds against
the links, to hosts that link to them. A host whose distrust clearly outweighs its trust is
blocked; a host that neither reaches is allowed. All steps are joins over one row per pair
of linked hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_spark.llm.shared import stored
from cohort_spark.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
DAMPING = 0.85
#: The spreading ends when a step moves less than this share of all seed weight.
TOLERANCE = 1e-3
#: How many times its trust a host's distrust must be to block it.
BLOCK_RATIO = 2.0
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first ``://`` up to ``/ ? #``, and then up to ``? #``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null. A rule's host
    also covers its subdomains; its path is the beginning of a path."""
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        value = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same & path.startswith(slash + rule_path), value))
    return F.greatest(*fits, F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links): links between different hosts found in the html."""
    host, _ = url_parts(F.col("url"))
    found = pages.select(host.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
    found = found.select("source", lower_ascii(F.col("target")).alias("target")).where("source != '' and source != target")
    return found.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score) from ``seeds`` (kind, host, weight): kind trust follows the links,
    kind distrust goes against them."""
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    out = both.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    edges = stored(both.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all_links")).alias("share")), "host-edges")
    seeds = stored(seeds.select("kind", "host", (F.col("weight") * (1 - DAMPING)).alias("score")), "host-seeds")
    total = seeds.agg(F.sum("score")).collect()[0][0] or 0.0
    scores = moved = seeds
    # Each step adds the weight that has come one link further.
    while not edges.isEmpty():
        moved = stored(moved.join(edges, ["kind", "host"]).groupBy("kind", F.col("target").alias("host")).agg(
            (F.sum(F.col("score") * F.col("share")) * DAMPING).alias("score")), "host-step")
        scores = scores.unionByName(moved)
        if (moved.agg(F.sum("score")).collect()[0][0] or 0.0) <= TOLERANCE * total:
            break
    return scores.groupBy("kind", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, html).

    A null url, or one without ``://``, has an empty host and path and is allowed, like any
    page on a host that no seed reaches. Null html has no links. Repeated rows count as often
    as they come; an empty table gives an empty result."""
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where(F.col("fit").isNotNull()).groupBy(
        F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    scores = spread(host_links(pages), seeds)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
    blocked = hosts.where(F.col("distrust") > BLOCK_RATIO * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.col("by_links"), F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
