"""Jobs over a crawler's log of fetched URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.urls import comparable_url, url_key
from tidemark.operators.components import connected_components, saved, spread_join
from tidemark.sources.tables import scan_table


def fetch_links(fetches: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every redirect and canonical link in a crawl log, as comparable URLs."""
    targets = F.array("redirect_url", "canonical_url")
    links = fetches.select("url", F.explode(targets).alias("target"))
    return links.select(comparable_url("url").alias("url"), comparable_url("target").alias("target")).filter(
        "url IS NOT NULL AND target IS NOT NULL")


def alias_groups(fetches: DataFrame) -> DataFrame:
    """Every URL of a crawl log with the smallest URL of its group, and the group's size.

    Redirects and canonical links join URLs, in either direction and over any number of steps.
    """
    seen = fetches.select(F.explode(F.array("url", "redirect_url", "canonical_url")).alias("url"))
    urls = seen.select(comparable_url("url").alias("url")).filter("url IS NOT NULL").distinct()
    groups = connected_components(fetch_links(fetches).select(url_key("url").alias("a"), url_key("target").alias("b")))
    grouped = saved(urls.withColumn("node", url_key("url")).join(groups, "node", "left").select(
        "url", F.coalesce("component", "node").alias("component")), "aliases")
    named = grouped.groupBy("component").agg(F.min("url").alias("alias_group"), F.count(F.lit(1)).alias("aliases"))
    return spread_join(grouped, named, "component").select("url", "alias_group", "aliases")


def redirect_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs of a crawl that redirects and canonical links make aliases of each other."""
    return alias_groups(scan_table(spark, data_dir, "page_fetches"))
