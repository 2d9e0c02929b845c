"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


LINKS_IN_TASK = 200_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per linked node; the component is its smallest reachable node.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Both only rewire links, so the table never
    grows beyond the links given, and long chains shrink by half or more in each turn. The number
    of tasks follows the number of links, so a small graph isn't dealt into many tiny files. Links
    with NULL ends and of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    tasks = 1 + edges.count() // LINKS_IN_TASK
    edges, before = edges.coalesce(tasks), None
    while True:
        both = edges.union(edges.select("v", "u")).coalesce(tasks)
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = (small.union(low.select("u", F.col("m").alias("v"))).coalesce(tasks).distinct()
                 .coalesce(tasks).checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct())
        before = state
