"""Allow or block web pages by host and path rules and by a list of URLs.

A handful of rules name a host (with its subdomains) and the start of a path;
the longest fitting rule decides. Pages without a rule are looked up in a list
of blocked canonical URLs that may hold billions of entries. A blocked Bloom
filter, one 64-bit word per block of the list, lets most pages pass without a
lookup; the possible hits go to an exact hash join, which removes the filter's
false positives.

A null URL, or one without "://", has an empty host and path, fits no rule, is
on no list and is allowed. Repeated pages are judged alike. An empty list
blocks nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.bloom import MOST_WORDS, flag_possible
from dialsense.llm.text import read_table


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """Host without www. or m., and path without a closing slash or .html."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""),
                    F.regexp_replace(path, r"(/|\.html)$", ""))


def rule_for(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host)))
               & F.startswith(path, F.lit(r.path)),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first])


def judge_pages(pages: DataFrame, listed: DataFrame,
                rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every page.

    `listed` has a column `url` of canonical URLs to block; repeats are fine.
    """
    listed = listed.select("url").where("url IS NOT NULL").distinct()
    n_words = max(1, min(MOST_WORDS, listed.count() // 4))
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    keyed = parsed.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("fits"),
                          F.when(F.col("host") != "", canonical_url(F.col("host"), F.col("path")))
                          .alias("key"))
    asked = keyed.withColumn("key", F.when(F.col("fits").isNull(), F.col("key")))
    passed = (flag_possible(asked, F.col("key"), listed, n_words)
              .withColumn("key", F.when(F.col("possible"), F.col("key"))))
    # Only possible hits keep a key; the others match nothing and need no lookup.
    possible = passed.where("key IS NOT NULL").join(
        listed.select(F.col("url").alias("key"), F.lit(True).alias("hit")), "key", "left")
    judged = possible.unionByName(passed.where("key IS NULL").withColumn("hit", F.lit(None).cast("boolean")))
    on_list = F.coalesce("hit", F.lit(False))
    return judged.select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(on_list, "block").otherwise("allow")).alias("verdict"),
        on_list.alias("listed"))


def campaign_landing_urls(pages: DataFrame) -> DataFrame:
    """Canonical URLs that the crawl reached through a campaign-tagged link."""
    url = F.col("url")
    return (pages.where(F.contains(url, F.lit("utm_source=")) & (url_host(url) != ""))
            .select(canonical_url(url_host(url), url_path(url)).alias("url")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict for every crawled page: by rule, else blocked if its canonical
    URL is the landing page of an advertising campaign."""
    pages = read_table(spark, source_dir, "pages")
    return judge_pages(pages, campaign_landing_urls(pages))
