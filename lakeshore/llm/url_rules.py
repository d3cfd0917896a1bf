"""Judging URLs by host and path rules through a join on hash prefixes.

A URL is expanded into every host suffix joined with every folder of its path,
as deep as the rules go.  The expressions meet the rules on the first digits
of their digest; the whole digest and the rest of the path then confirm a
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.workspace import read_source

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8

# (host, path, verdict)
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _folder(path: Column, depth: Column) -> Column:
    """The path up to its slash number ``depth``; empty for 0."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))
                  ).otherwise(F.lit(""))


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every host suffix of up to ``labels`` labels with every folder of up to ``slashes`` slashes."""
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), _labels(host))),
                           lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.lit(slashes), _slashes(path))),
                          lambda n: _folder(path, n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(folders, lambda f: F.concat(s, f))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules(host, path, verdict)`` each fit their host and all its subdomains
    where the URL's path starts with the rule's path; the longest host and path
    wins, and ``block`` wins between equal ones.  A URL that no rule fits,
    which includes NULL and a URL without ``://``, has a NULL rule and the
    verdict ``default``.  Repeated rows are all judged; columns of the four
    result names are replaced.
    """
    deepest = rules.agg(F.coalesce(F.max(_labels(F.col("host"))), F.lit(1)),
                        F.coalesce(F.max(_slashes(F.col("path"))), F.lit(0))).first()
    parts = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.coalesce(url, F.lit(""))), "path": url_path(F.coalesce(url, F.lit("")))})

    wanted = F.sha2(F.concat("host", _folder(F.col("path"), _slashes(F.col("path")))), 256)
    listed = rules.select(F.substring(wanted, 1, PREFIX_DIGITS).alias("_prefix"), wanted.alias("_wanted"),
                          F.col("path").alias("_rule_path"),
                          F.struct(F.length(F.concat("host", "path")).alias("length"),
                                   (F.col("verdict") == "block").alias("block"),
                                   F.concat("host", "path").alias("rule"), "verdict").alias("_rule"))
    found = (parts.select(F.col(key).alias("_key"), F.col("host").alias("_host"), F.col("path").alias("_path"))
             .withColumn("_expression", F.explode(_expressions(F.col("_host"), F.col("_path"), *deepest)))
             .withColumn("_digest", F.sha2("_expression", 256))
             .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
             .join(listed, "_prefix")
             .where((F.col("_digest") == F.col("_wanted")) & F.startswith("_path", "_rule_path"))
             .groupBy("_key", "_host", "_path").agg(F.max("_rule").alias("_rule")))
    return (parts.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.col("host") == F.col("_host"))
                       & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", F.lit(default))})
            .drop("_key", "_host", "_path", "_rule"))


def judge_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_source(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
