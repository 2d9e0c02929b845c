"""User-function operators, checked against built-in equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.operators import custom
from quarry.operators.text import word_count_whitespace
from quarry.plans import mapreduce


def test_map_reduce_word_count_equals_builtin(spark, odd):
    got = sorted(map(tuple, mapreduce.custom_map_reduce(spark, odd).collect()))
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet")
    want = sorted(map(tuple, word_count_whitespace(lines).collect()))
    assert got == want


def test_map_reduce_without_combiner(spark):
    df = spark.createDataFrame([("a b a",), ("b",), ("",)], "value string").repartition(3)
    got = dict(map(tuple, custom.map_reduce(df, mapreduce.word_mapper, mapreduce.sum_values).collect()))
    assert got == {"a": 2, "b": 2}


def test_scalar_flat_map_and_groups(spark):
    df = spark.createDataFrame([(1, "x y"), (2, "z")], "id long, s string")
    up = custom.apply_scalar(df, str.upper, "s", "string", "u").orderBy("id")
    assert [r.u for r in up.collect()] == ["X Y", "Z"]
    flat = custom.flat_map_rows(df, lambda r: [(r["id"], t) for t in r["s"].split()], "id long, t string")
    assert sorted(map(tuple, flat.collect())) == [(1, "x"), (1, "y"), (2, "z")]
    grouped = custom.reduce_groups(flat, ["id"], lambda k, vs: [(k, len(list(vs)))], "id long, n long")
    assert sorted(map(tuple, grouped.collect())) == [(1, 2), (2, 1)]


def test_combine_by_key_mean_matches_builtin(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet").repartition(5)
    got = custom.combine_by_key(
        ratings, "movie_id", "rating",
        create=lambda v: (v, 1), merge_value=lambda s, v: (s[0] + v, s[1] + 1),
        merge_states=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda s: s[0] / s[1],
        result_type="double")
    want = {r.movie_id: r.m for r in ratings.groupBy("movie_id").agg(F.avg("rating").alias("m")).collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    assert all(abs(r.result - want[r.movie_id]) < 1e-9 for r in rows)


@pytest.mark.parametrize("query,sql", [
    (mapreduce.custom_mean_ratings, mapreduce.CUSTOM_MEAN_RATINGS_SQL),
    (mapreduce.custom_capacity_classes, mapreduce.CUSTOM_CAPACITY_CLASSES_SQL),
    (mapreduce.custom_mergeable_aggregate, mapreduce.CUSTOM_MERGEABLE_AGGREGATE_SQL),
    (mapreduce.custom_row_mapper, mapreduce.CUSTOM_ROW_MAPPER_SQL),
    (mapreduce.custom_group_reducer, mapreduce.CUSTOM_GROUP_REDUCER_SQL)])
def test_user_functions_match_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_combine_by_key_keeps_large_and_absent_keys(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(big, 1), (None, 2), (big, 3), (None, 4)], "k bigint, v bigint").repartition(3)
    got = custom.combine_by_key(df, "k", "v", int, lambda s, v: s + v, lambda a, b: a + b, int, "bigint")
    assert {r.k: r.result for r in got.collect()} == {big: 4, None: 6}


def test_values_arrive_and_return_unchanged(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(1, big), (1, None), (None, big), (None, None)], "k int, v bigint").repartition(2)
    same = custom.apply_scalar(df, lambda v: v, "v", "bigint", "w")
    assert [r.v for r in same.collect()] == [r.w for r in same.collect()] and {r.w for r in same.collect()} == {big, None}
    schema = "k int, v bigint, d decimal(10,2)"
    rows = sorted([(1, big), (1, None), (None, big), (None, None)], key=str)
    mapped = custom.flat_map_rows(df, lambda r: [(r["k"], r["v"], None)], schema)
    assert sorted((tuple(r)[:2] for r in mapped.collect()), key=str) == rows
    grouped = custom.reduce_groups(df, ["k"], lambda k, rs: [(k, r["v"], None) for r in rs], schema)
    assert sorted((tuple(r)[:2] for r in grouped.collect()), key=str) == rows
    counted = custom.aggregate_states(df, "k", "v", set, lambda s, v: s | {v}, lambda a, b: a | b,
                                      lambda s: (len(s), None in s), "n int, absent boolean")
    assert sorted(map(tuple, counted.collect()), key=str) == [(1, 2, True), (None, 2, True)]


def test_tasks_pass_states_on_when_they_hold_many(spark, monkeypatch):
    monkeypatch.setattr(custom, "MOST_STATES", 3)
    df = spark.range(100).selectExpr("id % 10 as k", "id as v").repartition(2)
    total = custom.combine_by_key(df, "k", "v", int, lambda s, v: s + v, lambda a, b: a + b, int, "bigint")
    assert dict(map(tuple, total.collect())) == {k: sum(range(k, 100, 10)) for k in range(10)}


def test_geohash_of_known_and_unusable_points():
    assert mapreduce.geohash(57.64911, 10.40744) == "u4pruyd"
    point = {"latitude": "57.64911", "longitude": "10.40744", "needs_recoding": False}
    assert mapreduce.location_geohash(point) == "u4pruyd"
    bad = [{"latitude": None}, {"latitude": "91"}, {"longitude": "-180.5"}, {"latitude": "1e1"}, {"latitude": " 5"},
           {"needs_recoding": True}]
    assert [mapreduce.location_geohash(point | x) for x in bad] == [None] * len(bad)
    assert mapreduce.location_geohash(None) is None
    assert mapreduce.location_geohash({"latitude": "90", "longitude": "-180", "needs_recoding": None}) == "bpbpbpb"


def test_every_site_has_a_geohash_or_none(spark, odd):
    sites = {r.facility_id: r.location_1 for r in spark.read.parquet(f"{odd}/parking.parquet").collect()}
    got = mapreduce.parking_geohash(spark, odd)
    assert got.columns == ["facility_id", "geohash"]
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/parking.parquet").count() and any(r.geohash for r in rows)
    assert all(r.geohash == mapreduce.location_geohash(sites[r.facility_id] and sites[r.facility_id].asDict()) for r in rows)
