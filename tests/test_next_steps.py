"""Recommendations, retention, demand, abandoned carts, similar documents and nearest sites."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.operators import demand, nearest, visits
from quarry.plans import corpus, impressions, parking

QUERIES = [ (impressions, "abandoned_carts"),
           (corpus, "similar_documents"), (parking, "nearest_parking_sites")]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_matches_sql(spark, request, which, module, name):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(module, name)(spark, folder), folder, getattr(module, f"{name.upper()}_SQL"))


def test_forecast_beats_the_month_before_and_ignores_the_future(spark, medium):
    purchases = spark.read.parquet(f"{medium}/purchases.parquet")
    rows = {r.upc: r for r in demand.demand_forecast(purchases).collect()}
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows.values())
    error = sum((r.forecast - r.n_actual) ** 2 for r in rows.values())
    assert error < sum((r.n_before - r.n_actual) ** 2 for r in rows.values())
    past = demand.demand_forecast(purchases.where("date < '2014-12' or date not like '____-__-__ __:__:__'")).collect()
    assert {r.upc: round(r.forecast, 9) for r in past} == {u: round(r.forecast, 9) for u, r in rows.items()}
    assert {r.n_actual for r in past} == {0}


def test_forecast_with_little_history(spark):
    rows = [("a", "2014-11-01 00:00:00")] * 2 + [("b", "2014-12-01 00:00:00"), ("c", None), ("c", "01/11/2014 10:00")]
    orders = spark.createDataFrame(rows, "upc string, date string")
    assert [tuple(r) for r in demand.demand_forecast(orders).collect()] == [("a", 2.0, 0, 2)]
    assert demand.demand_forecast(orders, "2014-11").collect() == []


def test_carts(spark):
    # Events made up for the test: ties in time, a later purchase, letter case and a cart left for exactly a day.
    day = 86_400_000
    rows = [("1", "a", "ADD_CART", 0), ("1", "A", "view", day), ("1", "b", "add_cart", 5), ("1", "b", "remove_cart", 5),
            ("1", "c", "add_cart", 0), ("1", "c", "purchase", 9), ("1", "d", "add_cart", 1), ("anonymous", "a", "add_cart", 0),
            ("2", "a", "purchase", 0), ("2", "a", "add_cart", 0), ("2", "e", None, 9 * day)]
    events = spark.createDataFrame(rows, "cid string, sku string, action string, timestamp_ms bigint")

    def left(as_of=None):
        return sorted((r.cid, r.sku) for r in visits.abandoned_carts(events, as_of).collect())

    assert left() == [("1", "A")]
    assert left(day + 8) == [("1", "A"), ("1", "D")]
    assert left(day - 1) == []


def test_nearest_places_anywhere_on_the_globe(spark):
    draw = random.Random(3)
    points = [(draw.uniform(37.70, 37.72), draw.uniform(-122.42, -122.40)) for _ in range(60)]
    points += [(37.71, -122.41)] * 30 + [(90.0, 0.0), (89.9999, 170.0), (-89.0, 12.0), (0.0, 179.9999), (0.0, -179.9999), (10.0, 180.0)]
    rows = [(i, *p) for i, p in enumerate(points)]
    frame = spark.createDataFrame([*rows, rows[0], (999, None, 1.0)], "facility_id int, latitude double, longitude double")
    got = {}
    for r in nearest.nearest_places(frame, 4).orderBy("facility_id", "rank").collect():
        got.setdefault(r.facility_id, []).append((r.distance_m, r.near_id))

    def metres(a, b):
        (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return math.floor(2 * nearest.EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h))) + 0.5)

    assert got == {i: sorted((metres(p, q), j) for j, q in enumerate(points) if i != j)[:4] for i, p in enumerate(points)}
    assert nearest.nearest_places(frame.where(F.col("facility_id") < 2)).count() == 2
    assert nearest.nearest_places(frame.limit(0)).count() == 0
