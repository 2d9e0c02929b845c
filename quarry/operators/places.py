"""Parking sites: capacity conversion, type profiles, neighbourhood lookup and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import mean_half_up, parse_decimal, parse_truncated_int
from quarry.operators.joins import first_containing_box

CAPACITIES = ("regcap", "valetcap", "mccap")


def convert_capacities(sites: DataFrame, columns=CAPACITIES) -> DataFrame:
    """The capacity texts as integers (lenient, truncated; unreadable text is NULL), moved to
    the end of the row in the given order."""
    keep = [c for c in sites.columns if c not in columns]
    return sites.select(*keep, *[parse_truncated_int(c).alias(c) for c in columns])


def capacity_by_type(sites: DataFrame) -> DataFrame:
    """Sites and whole-number mean regular capacity per (primetype, secondtype) as stored,
    skipping blank primary types; most common first."""
    typed = sites.where(F.trim("primetype") != "").select(
        "primetype", "secondtype", parse_truncated_int("regcap").alias("regcap"))
    return (typed.groupBy("primetype", "secondtype")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.col("regcap").cast("bigint")).alias("_s"), F.count("regcap").alias("_n"))
            .select("primetype", "secondtype", "count",
                    mean_half_up("_s", "_n").alias("avg_spaces"))
            .orderBy(F.desc("count")))


def site_points(sites: DataFrame, key: str = "facility_id", location: str = "location_1",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, kept columns, latitude, longitude) per site; NULL coordinates when the location
    is missing, flagged for recoding, or not written as two decimal numbers."""
    loc = F.col(location)
    usable = loc.isNotNull() & ~F.coalesce(loc["needs_recoding"], F.lit(False))
    lat = parse_decimal(loc["latitude"])
    lon = parse_decimal(loc["longitude"])
    ok = usable & lat.isNotNull() & lon.isNotNull()
    return sites.select(key, *keep, F.when(ok, lat).alias("latitude"),
                        F.when(ok, lon).alias("longitude"))


def assign_neighborhood(sites: DataFrame, areas: DataFrame, key: str = "facility_id",
                        keep: tuple[str, ...] = (), cell: float | None = None) -> DataFrame:
    """Each site's point and neighbourhood: the containing box with the lowest area id, named
    by its address up to the first comma; 'N/A' when there is no point or no box."""
    points = site_points(sites, key, keep=keep)
    named = first_containing_box(points, areas, "latitude", "longitude", cell=cell)
    name = F.coalesce(F.substring_index(F.col("_payload"), ",", 1), F.lit("N/A"))
    return named.select(key, *keep, "latitude", "longitude", name.alias("neighborhood"))


def owner_facilities(sites: DataFrame, areas: DataFrame, owner: str = "MUNIPARK") -> DataFrame:
    """One owner's sites with neighbourhood, types and numeric capacities, largest first."""
    own = convert_capacities(sites.where(F.col("owner") == F.lit(owner)))
    keep = ("primetype", "landusetyp", "garorlot", *CAPACITIES)
    return (assign_neighborhood(own, areas, keep=keep)
            .select("facility_id", "neighborhood", *keep)
            .orderBy(F.desc_nulls_last("regcap")))


def top_neighborhoods(facilities: DataFrame, k: int = 20) -> DataFrame:
    """The k neighbourhoods with the highest mean regular capacity, ties by name."""
    usable = facilities.where((F.col("neighborhood") != "N/A") & F.col("regcap").isNotNull())
    return (usable.groupBy("neighborhood").agg(F.avg("regcap").alias("avg_regcap"))
            .orderBy(F.desc("avg_regcap"), F.asc("neighborhood")).limit(k))


def kmeans_centers(points: DataFrame, x: str, y: str, k: int = 5, max_iter: int = 100,
                   seed: int = 1, names: tuple[str, str] = ("center_x", "center_y")) -> DataFrame:
    """Euclidean k-means on raw (x, y): one row per cluster with its center and the number of
    points assigned to it (its nearest center). Training runs distributed in ``pyspark.ml``;
    only the k centers come back to the driver."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=[x, y], outputCol="features").transform(
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    centers = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        f"cluster int, `{names[0]}` double, `{names[1]}` double")
    sizes = model.transform(vectors).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (centers.join(sizes, "cluster", "left")
            .select("cluster", names[0], names[1],
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
