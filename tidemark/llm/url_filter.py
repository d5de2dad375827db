"""Block and allow rules for URLs that also reach a page's aliases.

A page that redirects to another page, or names it as its canonical address, is an
alias of it. Aliases form groups: the connected components of all such links. A rule
that fits a URL itself decides about it. A URL without a rule follows its group: an
explicitly allowed alias clears it, else a blocked alias blocks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.urls import ascii_lower, comparable_url, url_key
from tidemark.operators.components import connected_components, saved, spread_join
from tidemark.plans.crawl import fetch_links
from tidemark.sources.tables import table_path

#: Host and start of the path, and whether URLs there are blocked or allowed.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(ascii_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and refresh redirects in the pages' HTML that name a full URL, as ``url`` and ``target``."""
    found = F.explode(F.array_compact(F.array(*[
        F.nullif(F.regexp_extract(F.col(html_col), pattern, 1), F.lit("")) for pattern in (_LINK, _REFRESH)])))
    return pages.select(F.col(url_col).alias("url"), found.alias("target")).filter("target LIKE '%://%'")


def _fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule of every distinct ``url`` that has one."""
    places = urls.filter("url IS NOT NULL").distinct().select("url", url_host(F.col("url")).alias("host"),
                                                              url_path(F.col("url")).alias("path"))
    # A host and its parent domains: what follows each dot.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (places.withColumn("rule_host", F.explode(parents)).join(rules, "rule_host")
               .filter(F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    return (fitting.groupBy("url").agg(F.max(F.struct(F.length(rule), rule.alias("rule"), "action")).alias("best"))
            .select("url", "best.rule", "best.action"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] | DataFrame = tuple(RULES),
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` has ``url`` and ``target``, one row per redirect or canonical link; a
    target need not be a page itself, yet rules for it count. Links join URLs whose
    spellings differ only in the case of scheme and host or in the fragment; links from or to
    anything but ``http`` and ``https`` URLs are ignored. ``rules`` are rows of
    host, start of the path and action; a rule fits its host and all subdomains, and
    the longest fitting rule wins. ``rule`` is null where the verdict comes from
    aliases or, without any sign, is to allow. Null URLs and URLs without ``://``
    have an empty host and path and fit no rule. Rows that repeat a page give a row
    each; other columns are ignored.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "rule_host string, rule_path string, action string")
    rules = rules.toDF("rule_host", "rule_path", "action")
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url"))
    links = links.select(comparable_url("url").alias("url"), comparable_url("target").alias("target")).filter(
        "url IS NOT NULL AND target IS NOT NULL")
    # Components run on digests of 16 bytes, as every round moves all links.
    groups = saved(connected_components(links.select(url_key("url").alias("a"), url_key("target").alias("b"))), "urls")
    urls = rows.select("url").unionByName(links.select(F.explode(F.array("url", "target")).alias("url")))
    ruled = saved(_fitting_rules(urls, rules), "urls")
    node = url_key(comparable_url("url")).alias("node")
    by_group = (groups.join(ruled.select(node, "action"), "node").groupBy("component")
                # "allow" sorts before "block", so one allowed alias clears the group.
                .agg(F.min("action").alias("group_action")))
    followed = spread_join(groups, by_group, "component").select("node", "group_action")
    return rows.join(ruled, "url", "left").withColumn("node", node).join(followed, "node", "left").select(
        F.col("_id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("action", "group_action", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages, by rules and by the redirects and canonical links of the crawl and of the pages."""
    pages, fetches = (spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "page_fetches"))
    return filter_urls(pages, page_links(pages).unionByName(fetch_links(fetches)))
