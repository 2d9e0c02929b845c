"""Parking availability queries over ``parking`` (sites as exported, numbers kept as text) and
``neighborhoods`` (bounding boxes of named areas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import places as ops
from quarry.operators.nearest import nearest_places
from quarry.operators.stats import crosstab, describe_columns
from quarry.sources.files import read_table


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parking")


def _areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "neighborhoods")


def parking_capacity_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sites and mean regular capacity per primary and secondary type, most common first."""
    return ops.capacity_by_type(_sites(spark, folder))


def parking_capacity_by_type_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same report written in Spark SQL over a temporary view."""
    _sites(spark, folder).createOrReplaceTempView("parking_sites")
    return spark.sql(f"""
        SELECT primetype, secondtype, count(*) AS count,
               {_MEAN_HALF_UP_SPARK} AS avg_spaces
        FROM (SELECT primetype, secondtype, {_capacity('regcap', 'spark')} AS regcap
              FROM parking_sites WHERE trim(primetype) <> '') t
        GROUP BY primetype, secondtype ORDER BY count DESC""")


def parking_capacity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of the three capacities as numbers."""
    converted = ops.convert_capacities(_sites(spark, folder))
    return describe_columns(converted, list(ops.CAPACITIES))


def parking_owner_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled site counts by owner and primary type."""
    return crosstab(_sites(spark, folder), "owner", "primetype")


def parking_convert_capacities(spark: SparkSession, folder: str) -> DataFrame:
    """The sites with their capacities converted to integers, moved to the end."""
    return ops.convert_capacities(_sites(spark, folder))


def assign_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's point and the name of the neighbourhood box holding it."""
    return ops.assign_neighborhood(_sites(spark, folder), _areas(spark, folder))


def nearest_parking_sites(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k nearest other sites of every parking site; points that aren't on the globe count as missing."""
    points = ops.site_points(_sites(spark, folder))
    return nearest_places(points.where("latitude between -90 and 90 and longitude between -180 and 180"), k)


def owner_facilities(spark: SparkSession, folder: str, owner: str = "MUNIPARK") -> DataFrame:
    """One owner's sites with neighbourhood, types and capacities, largest first."""
    return ops.owner_facilities(_sites(spark, folder), _areas(spark, folder), owner)


def top_neighborhoods_by_capacity(spark: SparkSession, folder: str, owner: str = "MUNIPARK",
                                  k: int = 20) -> DataFrame:
    """The k neighbourhoods with the highest mean regular capacity among one owner's sites."""
    return ops.top_neighborhoods(owner_facilities(spark, folder, owner), k)


def parking_location_clusters(spark: SparkSession, folder: str, k: int = 5,
                              seed: int = 1) -> DataFrame:
    """k-means clusters of the sites' coordinates."""
    points = ops.site_points(_sites(spark, folder))
    return ops.kmeans_centers(points, "latitude", "longitude", k=k, seed=seed,
                              names=("center_lat", "center_lon"))


def _capacity(c: str, dialect: str = "duckdb") -> str:
    t = f"trim({c})"
    if dialect == "spark":
        return (f"CASE WHEN {t} RLIKE '^[+-]?[0-9]+([.][0-9]+)?\\\\z' "
                f"THEN try_cast(regexp_extract({t}, '^[+-]?[0-9]+', 0) AS INT) END")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+', 0) AS INTEGER) END")


# The mean of the integer capacities rounded half away from zero, in integer arithmetic.
_MEAN_HALF_UP_SPARK = ("CASE WHEN count(regcap) = 0 THEN NULL "
                       "WHEN sum(regcap) < 0 THEN -CAST((2 * -sum(regcap) + count(regcap)) "
                       "div (2 * count(regcap)) AS DOUBLE) "
                       "ELSE CAST((2 * sum(regcap) + count(regcap)) div (2 * count(regcap)) "
                       "AS DOUBLE) END")

PARKING_CAPACITY_BY_TYPE_SQL = f"""
SELECT primetype, secondtype, count(*) AS count,
       CASE WHEN count(regcap) = 0 THEN NULL
            ELSE CAST((2 * sum(regcap) + count(regcap)) // (2 * count(regcap)) AS DOUBLE) END
         AS avg_spaces
FROM (SELECT primetype, secondtype, {_capacity('regcap')} AS regcap
      FROM parking WHERE trim(primetype) <> '') t
GROUP BY primetype, secondtype ORDER BY count DESC
"""

PARKING_CAPACITY_SUMMARY_SQL = f"""
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       CAST(min(v) AS INTEGER) AS min_value, CAST(max(v) AS INTEGER) AS max_value
FROM (SELECT 'regcap' AS column_name, {_capacity('regcap')} AS v FROM parking
      UNION ALL SELECT 'valetcap', {_capacity('valetcap')} FROM parking
      UNION ALL SELECT 'mccap', {_capacity('mccap')} FROM parking) t
GROUP BY column_name
"""

PARKING_OWNER_CROSSTAB_SQL = """
WITH o AS (SELECT DISTINCT owner FROM parking), p AS (SELECT DISTINCT primetype FROM parking)
SELECT o.owner, p.primetype,
       (SELECT count(*) FROM parking s WHERE s.owner IS NOT DISTINCT FROM o.owner
          AND s.primetype IS NOT DISTINCT FROM p.primetype) AS n
FROM o, p
"""

PARKING_CONVERT_CAPACITIES_SQL = f"""
SELECT facility_id, owner, primetype, secondtype, landusetyp, garorlot, location_1,
       {_capacity('regcap')} AS regcap, {_capacity('valetcap')} AS valetcap,
       {_capacity('mccap')} AS mccap
FROM parking
"""

_POINTS_SQL = """
  pts AS (
    SELECT *, CASE WHEN ok THEN CAST(location_1.latitude AS DOUBLE) END AS latitude,
              CASE WHEN ok THEN CAST(location_1.longitude AS DOUBLE) END AS longitude
    FROM (SELECT *, location_1 IS NOT NULL AND NOT coalesce(location_1.needs_recoding, false)
                   AND coalesce(regexp_full_match(location_1.latitude, '[+-]?[0-9]+([.][0-9]+)?'), false)
                   AND coalesce(regexp_full_match(location_1.longitude, '[+-]?[0-9]+([.][0-9]+)?'), false)
                   AS ok
          FROM parking) s),
  named AS (
    SELECT pts.*, coalesce((SELECT split_part(address, ',', 1) FROM neighborhoods n
                            WHERE n.lat_min <= pts.latitude AND pts.latitude < n.lat_max
                              AND n.lon_min <= pts.longitude AND pts.longitude < n.lon_max
                            ORDER BY area_id LIMIT 1), 'N/A') AS neighborhood
    FROM pts)
"""

ASSIGN_NEIGHBORHOOD_SQL = f"""
WITH {_POINTS_SQL}
SELECT facility_id, latitude, longitude, neighborhood FROM named
"""

_OWNER_SQL = f"""
  facilities AS (
    SELECT facility_id, neighborhood, primetype, landusetyp, garorlot,
           {_capacity('regcap')} AS regcap, {_capacity('valetcap')} AS valetcap,
           {_capacity('mccap')} AS mccap
    FROM named WHERE owner = 'MUNIPARK')
"""

OWNER_FACILITIES_SQL = f"""
WITH {_POINTS_SQL}, {_OWNER_SQL}
SELECT * FROM facilities ORDER BY regcap DESC NULLS LAST
"""

TOP_NEIGHBORHOODS_BY_CAPACITY_SQL = f"""
WITH {_POINTS_SQL}, {_OWNER_SQL}
SELECT neighborhood, avg(regcap) AS avg_regcap FROM facilities
WHERE neighborhood <> 'N/A' AND regcap IS NOT NULL
GROUP BY neighborhood ORDER BY avg_regcap DESC, neighborhood LIMIT 20
"""

NEAREST_PARKING_SITES_SQL = f"""
WITH {_POINTS_SQL},
  p AS (SELECT DISTINCT facility_id AS id, radians(latitude) AS lat, radians(longitude) AS lon FROM pts
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
  d AS (SELECT a.id, b.id AS near_id, CAST(floor(0.5 + 12742000 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
        FROM p a JOIN p b ON a.id <> b.id)
SELECT id AS facility_id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, near_id) AS INTEGER) AS rank, near_id, distance_m
FROM d QUALIFY rank <= 3
"""
