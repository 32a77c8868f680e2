"""Block and allow rules for URLs, matched by hashed host and path expressions.

A rule names a host, with all its subdomains, and the start of a path.  Each
URL is expanded into every host suffix combined with every leading folder of
its path.  The expressions meet the rules in an equi-join on a short hash
prefix; the full digest and the exact path confirm a match, and the longest
rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares.
PREFIX = 8


@dataclass(frozen=True)
class Rule:
    """``verdict`` (block or allow) for URLs under ``host`` whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next slash, question mark or number sign; A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to the next question mark or number sign."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _folders(path: Column) -> Column:
    """The empty start and each start of ``path`` that ends in a slash."""
    parts = F.split(path, "/")
    deeper = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i > 0),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.concat(F.array(F.lit("")), deeper)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rule`` reads like ``example.net/en/`` and is null where none fits; such
    URLs get the ``default`` verdict.  A null URL, or one without ``://``, has
    an empty host and path and fits no rule.  Each distinct URL is judged once,
    so repeated ones cost little.  An empty table gives an empty table.
    Columns of ``pages`` with the names of the results are replaced.
    """
    spark = pages.sparkSession
    rest = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url))
    digest = lambda *parts: F.sha2(F.concat(*parts), 256)
    table = spark.createDataFrame(
        [(r.verdict, r.host, r.path, r.path[: r.path.rfind("/") + 1], r.host + r.path) for r in rules],
        "verdict string, rule_host string, rule_path string, folder string, rule string",
    )
    table = table.withColumn("rule_digest", digest("rule_host", F.lit("\n"), "folder")).withColumn("prefix", F.substring("rule_digest", 1, PREFIX))

    urls = rest.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
    split = urls.select("_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path"))
    expressions = (
        split.select("*", F.explode(_suffixes(F.col("_host"))).alias("_suffix"))
        .select("*", F.explode(_folders(F.col("_path"))).alias("_folder"))
        .select("_url", "_path", digest("_suffix", F.lit("\n"), "_folder").alias("_digest"))
        .withColumn("prefix", F.substring("_digest", 1, PREFIX))
    )
    matches = expressions.join(table, "prefix").where(
        (F.col("_digest") == F.col("rule_digest")) & F.col("_path").startswith(F.col("rule_path"))
    )
    decided = matches.groupBy("_url").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.col("rule"), F.col("verdict"))).alias("_best")
    )
    return rest.join(decided, F.col(url) == F.col("_url"), "left").select(
        *rest.columns,
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
