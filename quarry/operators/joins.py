"""Join helpers: lookups by a key that many rows share, and box lookups for points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner",
                 salts: int = 32) -> DataFrame:
    """Join a table with one row per key to one where a key may hold a large part of the rows.

    The rows of a key are spread over ``salts`` places by a hash of the whole row, and the key's
    one row stands in each of them. Adaptive execution can't do this where ``per_key`` comes from
    an aggregation on the same key.
    """
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    ready = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return spread.join(ready, [*keys, "_salt"], how).drop("_salt")


def first_containing_box(points: DataFrame, boxes: DataFrame, x: str, y: str,
                         box_id: str = "area_id", payload: str = "address",
                         x_min: str = "lat_min", x_max: str = "lat_max",
                         y_min: str = "lon_min", y_max: str = "lon_max",
                         cell: float | None = None) -> DataFrame:
    """Adds ``_box_id`` and ``_payload``: the containing box with the lowest id (NULL if none).

    Boxes are half-open: min <= coordinate < max. The boxes are listed by the grid cells of size
    ``cell`` (by default the mean box extent) that they touch, and each point looks up the one
    list of its cell, so points are never multiplied or regrouped.
    """
    b = boxes.select(F.struct(
        F.col(box_id).alias("id"), F.col(payload).alias("payload"),
        F.col(x_min).cast("double").alias("x0"), F.col(x_max).cast("double").alias("x1"),
        F.col(y_min).cast("double").alias("y0"), F.col(y_max).cast("double").alias("y1")).alias("b"))
    if cell is None:
        # Cells about as large as an average box keep both the cells of a box and the boxes of a
        # cell few.
        extent = b.agg(F.avg(F.greatest(F.col("b.x1") - F.col("b.x0"), F.col("b.y1") - F.col("b.y0")))).first()[0]
        cell = extent if extent and extent > 0 else 1.0

    def at(c) -> Column:
        return F.floor(c / cell).cast("bigint")

    lists = (b.withColumn("_cx", F.explode(F.sequence(at(F.col("b.x0")), at(F.col("b.x1")))))
             .withColumn("_cy", F.explode(F.sequence(at(F.col("b.y0")), at(F.col("b.y1")))))
             .groupBy("_cx", "_cy").agg(F.collect_list("b").alias("_boxes")))
    px, py = F.col(x), F.col(y)
    hits = F.filter("_boxes", lambda r: (r["x0"] <= px) & (px < r["x1"]) & (r["y0"] <= py) & (py < r["y1"]))
    return (points.withColumn("_cx", at(px)).withColumn("_cy", at(py)).join(lists, ["_cx", "_cy"], "left")
            .withColumn("_best", F.array_min(hits))
            .select(*points.columns, F.col("_best.id").alias("_box_id"), F.col("_best.payload").alias("_payload")))
