"""URL filter: host rules first, then path templates judged by their labelled pages.

Below each host, path segments that vary (numbers, or one of many rare values)
become wildcards.  A template whose labelled pages don't differ from its host's
in their share of blocked ones is merged with it.  A template without labelled
pages says nothing about that, and is judged by the same template on other
hosts.  Shares are smoothed from the whole collection down to the template, so a
few pages decide little.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANTS = 20
PRIOR = 2.0


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest (verdict, host/path) rule that fits a row's host and path, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def template_verdicts(paths: DataFrame) -> DataFrame:
    """(host, shape, rejected) from (host, shape, pages, labelled, blocked)."""
    segments = paths.select("host", "shape", "pages", F.posexplode(F.split("shape", "/")).alias("at", "segment"))
    values = segments.groupBy("host", "at", "segment").agg(F.sum("pages").alias("n"))
    places = values.groupBy("host", "at").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("total"))
    rare = (values.join(places.where(F.col("variants") > VARIANTS), ["host", "at"])
                  .where(F.col("n") * VARIANTS < F.col("total")).select("host", "at", "segment", F.lit("*").alias("any")))
    named = (segments.join(rare, ["host", "at", "segment"], "left")
                     .groupBy("host", "shape").agg(F.sort_array(F.collect_list(
                         F.struct("at", F.coalesce("any", "segment").alias("s")))).alias("path"))
                     .select("host", "shape", F.array_join("path.s", "/").alias("template")))
    leaves = paths.join(named, ["host", "shape"])

    def counted(*keys: str) -> DataFrame:
        return leaves.groupBy(*keys).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))

    def named_as(table: DataFrame, name: str) -> DataFrame:
        return table.withColumnsRenamed({"n": f"n_{name}", "b": f"b_{name}"})

    tree = (named_as(counted("host", "template"), "own").join(named_as(counted("host"), "host"), "host")
            .join(named_as(counted("template"), "like"), "template")
            .crossJoin(F.broadcast(named_as(counted(), "all"))))

    def share(name: str, prior: Column) -> Column:
        return (F.col(f"b_{name}") + PRIOR * prior) / (F.col(f"n_{name}") + PRIOR)

    tree = tree.withColumn("like", share("like", share("all", F.lit(0.5)))).withColumn("whole", share("host", F.col("like")))
    noise = 2 * F.sqrt(F.col("whole") * (1 - F.col("whole")) / F.greatest("n_own", F.lit(1)))
    differs = F.abs(F.col("b_own") / F.greatest("n_own", F.lit(1)) - F.col("whole")) > noise
    rejected = (F.when(F.col("n_own") == 0, F.col("like")).when(differs, share("own", F.col("whole")))
                 .otherwise(F.col("whole")) > 0.5)
    return named.join(tree.select("host", "template", rejected.alias("rejected")), ["host", "template"]).drop("template")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of (page_id, url).

    ``rules`` are ("allow" or "block", "host/path prefix"); the longest that
    fits decides and labels the page.  Other pages get the verdict of their
    path template.  A null url, or one without ://, has an empty host and path.
    Rows repeat as they come.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(rules)
    shape = F.regexp_replace(F.rtrim(F.col("path"), F.lit("/")), r"[^/]*\p{N}[^/]*", "*")
    ruled = parts.withColumn("rule", rule).withColumn("ruled", verdict).withColumn("shape", shape)
    paths = ruled.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("labelled"),
        F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked"))
    method = F.when(F.col("rejected"), "block").otherwise("allow")
    return (ruled.join(template_verdicts(paths), ["host", "shape"], "left")
                 .select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict")))
