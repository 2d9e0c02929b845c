"""Parking queries against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.functions.numbers import parse_truncated_int
from quarry.operators import places as ops
from quarry.plans import parking as plan

QUERIES = [
    ("parking_capacity_by_type", plan.PARKING_CAPACITY_BY_TYPE_SQL),
    ("parking_capacity_summary", plan.PARKING_CAPACITY_SUMMARY_SQL),
    ("parking_owner_crosstab", plan.PARKING_OWNER_CROSSTAB_SQL),
    ("parking_convert_capacities", plan.PARKING_CONVERT_CAPACITIES_SQL),
    ("assign_neighborhood", plan.ASSIGN_NEIGHBORHOOD_SQL),
    ("owner_facilities", plan.OWNER_FACILITIES_SQL),
    ("top_neighborhoods_by_capacity", plan.TOP_NEIGHBORHOODS_BY_CAPACITY_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    df = getattr(plan, name)(spark, folder)
    if name == "parking_convert_capacities":
        df = df.withColumn("location_1", F.to_json("location_1"))
        sql = sql.replace("location_1,", "to_json(location_1) AS location_1,", 1)
    assert_same_rows(df, folder, sql)


def test_sql_and_dataframe_forms_agree(spark, odd):
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    a = sorted(plan.parking_capacity_by_type(spark, odd).collect(), key=key)
    b = sorted(plan.parking_capacity_by_type_sql(spark, odd).collect(), key=key)
    assert a == b


def test_lenient_capacity_parse(spark):
    vals = ["12", " 7 ", "12.9", "-3.5", "+4", "", "N/A", "1,200", None, "1e3", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_truncated_int("t")).collect()]
    assert got == [12, 7, 12, -3, 4, None, None, None, None, None, None]


def _boxes(spark):
    return spark.createDataFrame(
        [(2, "Upper, City", 0.0, 10.0, 0.0, 10.0), (1, "Lower, City", 5.0, 15.0, 5.0, 15.0)],
        "area_id int, address string, lat_min double, lat_max double, lon_min double, lon_max double")


def _sites(spark):
    # Made-up sites for the test, with missing, flagged and unreadable locations.
    loc = "struct<latitude:string,longitude:string,needs_recoding:boolean>"
    return spark.createDataFrame(
        [(1, {"latitude": "6", "longitude": "6", "needs_recoding": False}),
         (2, {"latitude": "1", "longitude": "1", "needs_recoding": False}),
         (3, {"latitude": "50", "longitude": "50", "needs_recoding": False}),
         (4, {"latitude": "0", "longitude": "0", "needs_recoding": True}),
         (5, None), (6, {"latitude": "x", "longitude": "1", "needs_recoding": False}),
         (7, {"latitude": "10", "longitude": "10", "needs_recoding": False})],
        f"facility_id long, location_1 {loc}")


@pytest.mark.parametrize("cell", [None, 0.5, 3.0])
def test_lowest_box_wins_and_no_box_is_na(spark, cell):
    got = {r.facility_id: r.neighborhood
           for r in ops.assign_neighborhood(_sites(spark), _boxes(spark), cell=cell).collect()}
    assert got == {1: "Lower", 2: "Upper", 3: "N/A", 4: "N/A", 5: "N/A", 6: "N/A", 7: "Lower"}


def test_kmeans_recovers_planted_clusters(spark):
    import random
    rnd = random.Random(7)
    centers = [(0.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    pts = [(cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3)) for cx, cy in centers for _ in range(50)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = ops.kmeans_centers(df, "lat", "lon", k=3, seed=3).collect()
    assert sum(r.n for r in got) == 150
    found = sorted((round(r.center_x), round(r.center_y)) for r in got)
    assert found == sorted((round(a), round(b)) for a, b in centers)


def test_location_clusters_laws(spark, medium):
    rows = plan.parking_location_clusters(spark, medium).collect()
    points = ops.site_points(spark.read.parquet(f"{medium}/parking.parquet")).where(
        "latitude is not null").count()
    assert sorted(r.cluster for r in rows) == list(range(5))
    assert sum(r.n for r in rows) == points


def test_location_clusters_assign_nearest_and_beat_one_mean(spark, medium):
    import numpy as np
    centers = plan.parking_location_clusters(spark, medium).collect()
    pts = np.array([(r.latitude, r.longitude) for r in ops.site_points(
        spark.read.parquet(f"{medium}/parking.parquet")).where("latitude is not null").collect()])
    c = np.array([(r.center_lat, r.center_lon) for r in sorted(centers, key=lambda r: r.cluster)])
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    sizes = np.bincount(nearest, minlength=len(c))
    assert list(sizes) == [r.n for r in sorted(centers, key=lambda r: r.cluster)]
    assert d.min(axis=1).sum() <= ((pts - pts.mean(axis=0)) ** 2).sum()


def test_many_boxes_take_the_grid_path(spark):
    import random
    rnd = random.Random(3)
    boxes = []
    for i in range(200):
        x, y = rnd.uniform(0, 10), rnd.uniform(0, 10)
        boxes.append((i, f"Area {i}, City", x, x + rnd.uniform(0.1, 1.0), y, y + rnd.uniform(0.1, 1.0)))
    areas = spark.createDataFrame(boxes, "area_id int, address string, lat_min double, lat_max double, "
                                         "lon_min double, lon_max double")
    pts = [(i, rnd.uniform(0, 11), rnd.uniform(0, 11)) for i in range(500)]
    points = spark.createDataFrame(pts, "facility_id long, latitude double, longitude double")
    from quarry.operators.joins import first_containing_box
    got = {r.facility_id: r._box_id for r in first_containing_box(points, areas, "latitude", "longitude").collect()}
    for fid, x, y in pts:
        inside = [b[0] for b in boxes if b[2] <= x < b[3] and b[4] <= y < b[5]]
        assert got[fid] == (min(inside) if inside else None)
