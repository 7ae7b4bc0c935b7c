"""URL block and allow rules, matched through hashed host-suffix and path-prefix expressions.

Every URL expands into all suffixes of its host (cut at dots) combined with all
prefixes of its path (cut after slashes). Expressions and rules meet in an
equi-join on the first digits of their SHA-256 digests; full digests confirm a
match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.session import read_table

#: Hexadecimal digits of a digest on which URLs and rules are joined (four bytes).
HASH_PREFIX = 8
#: Production rules: host, path and verdict.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column) -> tuple[Column, Column]:
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.when(
        i < F.size(steps), F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/"))).otherwise(path))
    return hosts, F.array_distinct(folders)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Append a struct column ``judged`` (host, path, rule, verdict) to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path; rule paths
    end in ``/`` or name one whole path. The longest rule wins, then the one with
    the longer host, then the greater verdict text. Rules with a NULL are
    ignored; repeated rules count once. URLs that no rule fits get ``default``
    and a NULL rule. Equal URLs are judged once, so a hot host costs one row.
    """
    host, path = url_parts(F.col("_url"))
    urls = pages.select(F.col(url).alias("_url")).select(host.alias("host"), path.alias("path")).distinct()
    hosts, folders = _expressions(F.col("host"), F.col("path"))
    expanded = (urls.select("host", "path", F.explode(hosts).alias("_h"), folders.alias("_paths"))
                .select("host", "path", "_h", F.explode("_paths").alias("_p"))
                .withColumn("_digest", F.sha2(F.concat("_h", F.lit("\n"), "_p"), 256)))
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.sha2(F.concat("host", F.lit("\n"), "path"), 256).alias("_full"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("_host_length"), "verdict")
    hits = (expanded.join(known.withColumn("_key", F.substring("_full", 1, HASH_PREFIX)),
                          F.substring("_digest", 1, HASH_PREFIX) == F.col("_key"))
            .where(F.col("_digest") == F.col("_full")))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "_host_length", "verdict", "rule")).alias("_best"))
    found = best.select(F.struct("host", "path").alias("_at"), "_best")
    host, path = url_parts(pages[url])
    joined = pages.select(F.struct(*pages.columns).alias("_row"), F.struct(host.alias("host"), path.alias("path")).alias("_own"))
    joined = joined.join(found, F.col("_own") == F.col("_at"), "left")
    return joined.select("_row.*", F.struct(
        "_own.host", "_own.path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict")).alias("judged"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")
