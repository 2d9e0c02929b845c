"""The nearest other places of every place on the globe."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_per_key
from quarry.operators.stats import rank_top_n
from quarry.session import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000


def distance_m(lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str) -> Column:
    """Great-circle distance of two points in degrees, in whole metres rounded half up."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.floor(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0)))) + 0.5)


def nearest_places(places: DataFrame, k: int = 3, key: str = "facility_id", first_cell_m: float = 20) -> DataFrame:
    """For every place (key, latitude, longitude) the k nearest others: (key, rank, near_id, distance_m), ties by id.
    Places without a coordinate are left out on both sides; repeated rows count once.

    Points lie in a grid of cubes around the globe, so that neither the poles nor the date line are special.
    A point is compared with its own and the adjoining cells. If the places found are all nearer than anything
    beyond these cells can be, they are final; the other points go on to cells four times as large. Crowded areas are thus
    settled in small cells and remote places in large ones. Larger steps would compare and sort many more places for
    each point, as their number grows with the square of the step. Of places at one point only the first k + 1 can be
    among anyone's nearest, so the rest aren't compared."""
    ensure_checkpoint_dir(places.sparkSession)
    point = ["latitude", "longitude"]
    sites = places.where("latitude is not null and longitude is not null").select(F.col(key).alias("id"), *point).distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at")
    few = rank_top_n(sites, point, [F.asc("id")], k + 1).select("id", *point, at).checkpoint()
    rest, final, cell = few.select(*point, "at").dropDuplicates(point), [], first_cell_m / EARTH_RADIUS_M
    steps = F.array(*[F.array(*[F.lit(d) for d in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    while True:
        own = F.transform("at", lambda c: F.floor(c / cell))
        others = few.select(own.alias("cell"), "id", *[F.col(c).alias(f"to_{c}") for c in point])
        around = F.transform(steps, lambda step: F.zip_with(own, step, lambda c, d: c + d))
        pairs = rest.withColumn("cell", F.explode(around)).join(others, "cell").select(
            *point, "id", distance_m(*point, "to_latitude", "to_longitude").alias("distance_m"))
        whole = cell >= 2  # the cells around any point hold the whole globe
        if not whole:
            # One metre less, since distances are rounded. Places beyond can't settle a point, so they aren't
            # ranked; those at the point itself always are, so that no point is lost.
            reach = 2 * EARTH_RADIUS_M * math.asin(cell / 2) - 1
            pairs = pairs.where(F.col("distance_m") < max(reach, 1))
        found = (rank_top_n(pairs, point, [F.asc("distance_m"), F.asc("id")], k + 1).groupBy(*point)
                 .agg(F.array_sort(F.collect_list(F.struct("distance_m", "id"))).alias("near")).checkpoint())
        if whole:
            final.append(found)
            break
        settled = (F.size("near") > k) & (F.element_at("near", -1)["distance_m"] < reach)
        final.append(found.where(settled))
        rest, cell = found.where(~settled).select(*point, at), cell * 4
        if rest.isEmpty():
            break
    near = reduce(DataFrame.union, final).select(*point, "near")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (join_per_key(sites, near, point).select("id", F.posexplode(others).alias("place", "other"))
            .select(F.col("id").alias(key), (F.col("place") + 1).alias("rank"), F.col("other.id").alias("near_id"), "other.distance_m"))
