"""Decide which web pages may be used, from rules on URLs and from links.

Rules name a host and the start of a path. Pages that no rule fits are judged
by their host: trust spreads from hosts with allowed pages along their links,
and distrust spreads from hosts with blocked pages to the hosts that link to
them. Both are random walks with restarts, as in personalised PageRank,
computed over the table of host links.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize
from shoplens.llm.batches import ROW

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for NULL and for text without "://"."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules given as {"example.org/start": "allow" or "block"} as a table."""
    rows = [(rule, *rule.partition("/")[::2], verdict) for rule, verdict in rules.items()]
    return spark.createDataFrame([(r, h.lower(), f"/{p}", v) for r, h, p, v in rows], "rule string, host string, path string, verdict string")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every host the rules that name it or a domain above it, longest first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = hosts.select("host", F.explode(above).alias("domain")).join(rules.withColumnRenamed("host", "domain"), "domain")
    one = F.struct((-F.length("rule")).alias("order"), "rule", "path", "verdict")
    return named.groupBy("host").agg(F.sort_array(F.collect_list(one)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target, links); expects host and html. Relative links stay on their host."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    return (
        pages.select(F.col("host").alias("source"), target.alias("target")).withColumn("target", lower_ascii(F.col("target")))
        .filter("source <> target and source <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    )


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, steps: int = 30, tolerance: float = 1e-6) -> DataFrame:
    """Trust along links and distrust against them, on the scale of the seeds.

    ``seeds`` has host, trust and distrust (0 to 1 each, together at most 1).
    A host's trust is its seed and ``damping`` of what the hosts that link to it
    pass on, each splitting its trust by number of links; what a host without
    links would pass on is lost. Its distrust is the chance to meet a blocked
    page from one of its pages: an allowed or blocked page ends the walk, any
    other goes on with chance ``damping`` along one of the host's links. So
    only hosts that can be reached from a host count for its distrust, however
    many others link to them. Stops after ``steps`` or once a step moves less
    than ``tolerance`` in total. Returns host, trust, distrust.
    """
    total = links.groupBy("source").agg(F.sum("links").alias("total"))
    undecided = seeds.select(F.col("host").alias("source"), (1 - F.col("trust") - F.col("distrust")).alias("undecided"))
    parts = links.join(total, "source").join(undecided, "source", "left").withColumn("part", damping * F.col("links") / F.col("total"))
    forward = parts.select(F.lit("trust").alias("kind"), "source", "target", "part")
    backward = parts.select(
        F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"),
        (F.col("part") * F.coalesce("undecided", F.lit(1.0))).alias("part"),
    )
    edges = materialize(forward.unionByName(backward), "host-links")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
    start = materialize(start.filter("score > 0"), "host-seeds")
    scores = start
    for _ in range(0 if edges.isEmpty() else steps):
        passed = scores.join(edges, (scores["kind"] == edges["kind"]) & (scores["host"] == edges["source"])).select(
            F.col("target").alias("host"), scores["kind"], (F.col("score") * F.col("part")).alias("score")
        )
        after = materialize(passed.unionByName(start.select("host", "kind", "score")).groupBy("host", "kind").agg(F.sum("score").alias("score")), "host-scores")
        moved = after.unionByName(scores.withColumn("score", -F.col("score"))).groupBy("host", "kind").agg(F.sum("score").alias("d"))
        scores = after
        if (moved.agg(F.sum(F.abs("d"))).first()[0] or 0) < tolerance:
            break
    return scores.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html", max_distrust: float = 0.5) -> DataFrame:
    """The pages in the struct ``row``, without their HTML, with host, path, rule and verdict.

    The longest rule that names the page's host or a domain above it, and
    starts the page's path, decides; of equally long ones, the first by text.
    Otherwise the host's scores do: "block" if its distrust is over
    ``max_distrust`` and exceeds its trust, else "allow". A host's seeds are
    its shares of allowed and of blocked pages. Pages without a host that no
    rule can name are allowed. Repeated rows are judged alike and all stay.
    """
    host, path = url_parts(url)
    parted = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias(ROW), host.alias("host"), path.alias("path"),
        F.col(html).alias("html"),
    )
    hosts = materialize(parted.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "hosts")
    known = materialize(host_rules(hosts, rules), "host-rules")
    fits = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = parted.drop("html").join(known, "host", "left").withColumn("fit", fits)
    share = {k: F.avg((F.coalesce(F.col("fit.verdict"), F.lit("")) == v).cast("double")).alias(k) for k, v in (("trust", "allow"), ("distrust", "block"))}
    seeds = ruled.filter("host <> ''").groupBy("host").agg(*share.values())
    scores = spread_trust(seeds, host_links(parted))
    bad = scores.filter((F.col("distrust") > max_distrust) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("host_verdict"))
    bad = materialize(bad, "distrusted-hosts")
    return ruled.join(bad, "host", "left").select(
        ROW, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "host_verdict", F.lit("allow")).alias("verdict")
    )
