"""URL filters: domain rules first, then a tree of path templates judged by the purity of its labels.

Each host has a tree of path segments. Segments that vary (many values, few visits
each) become wildcards, level by level, so a host's pages share a few templates.
Sibling templates whose labels do not differ significantly are merged, and a template
is rejected if the smoothed share of bad labels in its branch is high.

Defined results: a null url, or one without ``://``, has an empty host and path and is
judged like any other; a template without labels gets the overall share of bad ones,
which alone never rejects; without labels everything is allowed.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import run_folder

#: Levels with segments of their own; what lies deeper is one wildcard.
LEVELS = 6


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url, both empty if it has none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def by_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one text, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def templates(urls: DataFrame, least_values: int = 8, most_visits: float = 5.0) -> DataFrame:
    """``urls`` (host, path, ...) with ``template``: the path with its variable segments as ``*``.

    A level below a common prefix is variable if it has at least ``least_values``
    values and fewer than ``most_visits`` urls for each.
    """
    folder = run_folder(urls.sparkSession, "url_templates")
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/", LEVELS + 1)
    segments = urls.groupBy("host", "path").agg(F.count("*").alias("visits")).withColumn("parts", parts)
    tree = segments.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        value = F.get("parts", F.lit(level))
        children = tree.where(value.isNotNull()).groupBy("host", "template", value.alias("value"))
        spread = children.agg(F.sum("visits").alias("visits")).groupBy("host", "template")
        spread = spread.agg(F.count("*").alias("n_values"), F.sum("visits").alias("n_visits"))
        varies = spread.where((F.col("n_values") >= least_values) & (F.col("n_visits") < most_visits * F.col("n_values")))
        tree = tree.join(varies.select("host", "template", F.lit("*").alias("wild")), ["host", "template"], "left")
        step = F.when(value.isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("wild", value)))
        tree = tree.withColumn("template", F.concat("template", step)).drop("wild")
        tree.write.parquet(f"{folder}/level-{level}")
        tree = urls.sparkSession.read.parquet(f"{folder}/level-{level}")
    deeper = F.when(F.size("parts") > LEVELS, "/**").otherwise("")
    tree = tree.select("host", "path", F.concat("template", deeper).alias("template"))
    return urls.join(tree, ["host", "path"])


def purity(labelled: DataFrame, weight: float = 5.0) -> DataFrame:
    """For each (host, template) of ``labelled`` (with ``bad``: 1, 0 or null) the smoothed share of bad urls, ``share``."""
    counts = labelled.groupBy("host", "template").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
    counts = counts.fillna(0, ["bad"]).withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
    branch = counts.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    overall = counts.agg((F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("overall"))
    pooled = F.col("all_bad") / F.greatest("all_n", F.lit(1))
    spread = F.sqrt(F.col("n") * pooled * (1 - pooled))
    alike = (F.col("n") > 0) & (F.abs(F.col("bad") - F.col("n") * pooled) <= 1.96 * spread)
    bad, n = F.when(alike, F.col("all_bad")).otherwise(F.col("bad")), F.when(alike, F.col("all_n")).otherwise(F.col("n"))
    share = (bad + weight * F.coalesce("overall", F.lit(0.0))) / (n + weight)
    joined = counts.join(branch, ["host", "parent"]).join(F.broadcast(overall))  # one row
    return joined.select("host", "template", F.when(n > 0, share).otherwise(F.lit(0.0)).alias("share"))


def judge(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url", key: str = "page_id", most_bad: float = 0.5) -> DataFrame:
    """(key, host, path, rule, verdict, template, share) for every page; the rules' verdicts are the tree's labels."""
    host, path = split_url(F.col(url))
    split = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rule, verdict = by_rules(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "ruled": verdict})
    known = templates(ruled).withColumn("bad", (F.col("ruled") == "block").cast("int"))
    judged = known.join(purity(known), ["host", "template"])
    own = F.when(F.col("share") > most_bad, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "template", "share"
    )
