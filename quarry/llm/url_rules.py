"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host and a path prefix and also covers every subdomain of the host. Reversing the
labels of a host (``blog.example.org`` becomes ``org/example/blog/``) turns "this host and its
subdomains" into one interval of sorted keys, and intervals of different rules are nested or
disjoint. Urls and rules are therefore sorted together and swept once: the sweep carries one slot
for each nesting depth with the rule host opened last at that depth, which together are the stack
of rules that may still be open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty without ``://`` and for NULL."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is unknown."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by ``/`` (which no host holds)."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               salts: int = 64) -> DataFrame:
    """Judge every row's url by the longest fitting rule.

    ``rules`` has the columns host, path and verdict. The result has the input's columns and
    ``host``, ``path``, ``rule`` (host and path of the rule, NULL without one) and ``verdict``;
    input columns of these names are replaced. A NULL url or one without ``://`` has an empty
    host and path and gets the default verdict. Of rules with the same host and path the
    smallest verdict counts. No rules: the default verdict for all.

    Rows of one top-level label are spread over ``salts`` sorted runs by a hash of the whole row,
    so that a busy host fills no single task; the rules, one row per rule host, are repeated in
    each run. Rules of one host travel together and are tried longest first.
    """
    spark = urls.sparkSession
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    points = (urls.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
              .withColumn("key", reversed_host(F.col("host")))
              .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)).cast("int")))

    clean = (rules.where("host is not null and path is not null and verdict is not null")
             .select(F.translate("host", UPPER, UPPER.lower()).alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict")))
    hosts = (clean.groupBy(reversed_host(F.col("host")).alias("key"))
             .agg(F.collect_list(F.struct(
                 F.length(F.concat("host", "path")).alias("size"), "path",
                 F.concat("host", "path").alias("rule"), "verdict")).alias("rules"))
             .withColumn("depth", F.size(F.split("key", "/")) - 1))
    # As many slots as the deepest rule host has labels, a number known from the rules alone.
    depth = hosts.agg(F.max("depth")).first()[0] or 0

    starts = hosts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    events = (points.withColumn("kind", F.lit(1))
              .unionByName(starts.withColumn("kind", F.lit(0)), allowMissingColumns=True)
              .withColumn("top", F.substring_index("key", "/", 1)))
    sweep = (Window.partitionBy("top", "salt").orderBy("key", "kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opened = [F.last(F.when(F.col("depth") == d, F.struct("key", "rules")), ignorenulls=True)
              .over(sweep).alias(f"open{d}") for d in range(1, depth + 1)]
    swept = events.select("row", "host", "path", "key", "kind", *opened).where("kind = 1")

    none = F.lit(None).cast("struct<size:int,path:string,rule:string,verdict:string>")

    def fitting(slot: str) -> Column:
        open_here = F.startswith(F.col("key"), F.col(f"{slot}.key"))
        fits = F.filter(F.col(f"{slot}.rules"), lambda r: F.startswith(F.col("path"), r["path"]))
        return F.when(open_here, F.array_max(fits))

    best = reduce(lambda a, b: F.greatest(a, b),
                  [fitting(f"open{d}") for d in range(1, depth + 1)], none) if depth else none
    judged = swept.withColumn("best", best)
    return judged.select("row.*", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
