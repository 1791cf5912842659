"""URL filter lists: allow and block rules on hosts with their subdomains and on paths.

Every URL is expanded into its host suffixes combined with its path prefixes. The
expressions meet the rules by an equi-join on a short hash prefix; a match counts only if
the full digests agree, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import stored, table

# (host, path, verdict): the filter list applied to crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares first


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column, most: int) -> Column:
    """The last 1 to ``most`` labels of ``host``, joined by dots."""
    labels = F.split(host, "\\.")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_prefixes(path: Column, most: int) -> Column:
    """The empty prefix and those that end at one of the first ``most`` slashes."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most))),
        lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"),
                                         F.lit("/"))).otherwise(""))


def filter_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge each distinct URL: ``url, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's path. The longest fitting rule wins; between rules
    of equal length, or one listed twice, ``block`` wins over ``allow``. ``rule`` is null
    and the verdict ``default`` where none fits. Rules with a null host, path or verdict
    are ignored. A null URL is judged once, with empty host and path.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict")).dropna().distinct()
    # A rule's path may end inside a segment. It is looked up by its part up to the last
    # slash, and the rest is compared after the join.
    rule_key = F.concat("rule_host", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0))
    rules = rules.withColumn("digest", F.sha2(rule_key, 256))
    # Longer suffixes and deeper prefixes than any rule has can't match.
    most = rules.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", "\\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)).alias("slashes"),
    ).first()
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    distinct = urls.select(F.col(url_col).alias("url")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expressions = distinct.select(
        "url", "host", "path",
        F.explode(_host_suffixes(F.col("host"), most.labels)).alias("suffix")).select(
        "*", F.explode(_path_prefixes(F.col("path"), most.slashes)).alias("start")).select(
        "url", "host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("found"))
    expressions = expressions.withColumn("prefix", F.substring("found", 1, PREFIX_DIGITS))

    hit = (F.col("found") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = expressions.join(rules, "prefix", "left").groupBy("url", "host", "path").agg(
        F.max(F.when(hit, F.struct(F.length(rule).alias("length"),
                                   F.col("rule_verdict").alias("verdict"),
                                   rule.alias("rule")))).alias("best"))
    return best.select("url", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter list's verdict on the URL of every page:
    ``page_id, host, path, rule, verdict``."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    # Stored, so that the pages of one URL can be split over tasks in the join.
    judged = stored(filter_urls(pages, rules).withColumnRenamed("url", "judged_url"))
    return pages.join(judged, pages.url.eqNullSafe(judged.judged_url)).select(
        "page_id", "host", "path", "rule", "verdict")
