"""URL filtering by host rules and by trust that spreads over links.

Rules name a host and a path prefix; the longest rule that fits an url
decides.  Urls without a rule are judged by their host.  Trust starts at the
hosts that rules mostly allow and flows along links to the hosts they link to;
distrust starts at the hosts that rules mostly block and flows against links,
to the hosts that link to them.  Both are personalised PageRanks.  A host
whose distrust outweighs its trust is blocked.

Host edges come from absolute links in the pages, and from each subdomain to
the nearest parent domain that is a host itself, and back.

Ranks are computed until no host's moves by more than ``TOLERANCE``; each is then within six
times that of its final value.  So a host counts as reached by neither only if its
share is that small: some 45 links from the nearest seed.

Defined results: an url that is null or has no ``://`` has an empty host and
path and is allowed; hosts that neither trust nor distrust reaches are allowed; repeated
page ids each get their row; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.session import new_run_dir, shared_dir

#: (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING, TOLERANCE = 0.85, 1e-4
#: Share of distrust from which a host is blocked.
THRESHOLD = 0.5

_LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """verdict and name of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, name, prefix in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        rule = F.struct(F.lit(verdict).alias("verdict"), F.lit(name + prefix).alias("rule"))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts."""
    links = (
        pages.where(F.col("html").contains("//"))
        .select(
            F.col("host").alias("source"),
            F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"),
        )
        .select("source", F.translate("target", ascii_uppercase, ascii_lowercase).alias("target"))
    )
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = hosts.select(
        F.col("host").alias("source"),
        F.posexplode(
            F.when(
                F.size(labels) > 2,
                F.transform(
                    F.sequence(F.lit(2), F.size(labels) - 1),
                    lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."),
                ),
            )
        ).alias("up", "target"),
    )
    nearest = (
        parents.join(hosts.withColumnRenamed("host", "target"), "target")
        .groupBy("source")
        .agg(F.min_by("target", "up").alias("target"))
    )
    back = nearest.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (
        links.unionByName(nearest)
        .unionByName(back)
        .where((F.col("source") != F.col("target")) & (F.col("source") != ""))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def seed_hosts(pages: DataFrame) -> DataFrame:
    """(host, trust, distrust): 1 for hosts whose pages rules mostly allow or block."""
    share = F.avg((F.col("rule.verdict") == "allow").cast("int")), F.count("rule")
    allowed, ruled = share
    rows = pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), ruled.alias("ruled"), allowed.alias("allowed")
    )
    mostly = F.col("ruled") * 2 > F.col("pages")
    return rows.select(
        "host",
        (mostly & (F.col("allowed") > 0.5)).cast("double").alias("trust"),
        (mostly & (F.col("allowed") < 0.5)).cast("double").alias("distrust"),
    )


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(host, trust, distrust) after both have spread from the seeds over the edges."""
    shared_dir(seeds.sparkSession)
    leaving = edges.groupBy("source").agg(F.sum("links").alias("leaving"))
    coming = edges.groupBy("target").agg(F.sum("links").alias("coming"))
    weighed = edges.join(leaving, "source").join(coming, "target")
    no = F.lit(0.0)
    forward = weighed.select(
        F.col("source").alias("host"),
        F.col("target").alias("to"),
        (F.col("links") / F.col("leaving")).alias("trusted"),
        no.alias("blamed"),
    )
    against = weighed.select(
        F.col("target").alias("host"),
        F.col("source").alias("to"),
        no.alias("trusted"),
        (F.col("links") / F.col("coming")).alias("blamed"),
    )
    flows = forward.unionByName(against).checkpoint()
    others = flows.select("host").distinct().join(seeds, "host", "left_anti")
    start = seeds.unionByName(others.select("host", no.alias("trust"), no.alias("distrust")))
    start = start.checkpoint()
    if flows.isEmpty():
        return start
    ranks, change, rounds = start, 1.0, 0
    folder = new_run_dir(seeds.sparkSession, "link-ranks")
    while change > TOLERANCE:
        received = (
            flows.join(ranks, "host")
            .groupBy(F.col("to").alias("host"))
            .agg(
                F.sum(F.col("trust") * F.col("trusted")).alias("more_trust"),
                F.sum(F.col("distrust") * F.col("blamed")).alias("more_distrust"),
            )
        )
        before = ranks.select(
            "host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust")
        )
        moved = (
            start.join(received, "host", "left")
            .join(before, "host")
            .select(
                "host",
                *[
                    ((1 - DAMPING) * F.col(x) + DAMPING * F.coalesce(f"more_{x}", no)).alias(x)
                    for x in ("trust", "distrust")
                ],
                "old_trust",
                "old_distrust",
            )
        )
        # A table, not a checkpoint: Spark would multiply the estimated sizes of these in each round.
        rounds += 1
        moved.write.parquet(f"{folder}/{rounds}")
        moved = seeds.sparkSession.read.parquet(f"{folder}/{rounds}")
        moves = F.max(
            F.abs(F.col("trust") - F.col("old_trust"))
            + F.abs(F.col("distrust") - F.col("old_distrust"))
        )
        ranks = moved.select("host", "trust", "distrust")
        change = moved.agg(moves).first()[0] or 0.0
    return ranks


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page."""
    spark = pages.sparkSession
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    located = pages.select(
        "page_id", "html", host.alias("host"), path.alias("path")
    ).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    folder = new_run_dir(spark, "host-ranks")
    ranks = spread(seed_hosts(located), host_edges(located))
    bad = ranks.where(
        (F.col("distrust") > 0)
        & (F.col("distrust") >= THRESHOLD * (F.col("trust") + F.col("distrust")))
    )
    bad.select("host", F.lit("block").alias("judged")).write.parquet(folder)
    return (
        located.drop("html")
        .join(spark.read.parquet(folder), "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.rule").alias("rule"),
            F.coalesce("rule.verdict", "judged", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
