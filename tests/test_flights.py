"""Flight queries against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.functions.numbers import is_prime, ratio_half_up
from quarry.operators import flights as ops
from quarry.plans import flights as plan

QUERIES = [
    ("airline_flight_counts", plan.AIRLINE_FLIGHT_COUNTS_SQL),
    ("airline_delay_counts", plan.AIRLINE_DELAY_COUNTS_SQL),
    ("airline_delay_rates", plan.AIRLINE_DELAY_RATES_SQL),
    ("airline_delay_profile", plan.AIRLINE_DELAY_PROFILE_SQL),
    ("airline_report", plan.AIRLINE_REPORT_SQL),
    ("airport_mean_arrival_delay", plan.AIRPORT_MEAN_ARRIVAL_DELAY_SQL),
    ("airport_delay_stats", plan.AIRPORT_DELAY_STATS_SQL),
    ("airport_flights_per_day", plan.AIRPORT_FLIGHTS_PER_DAY_SQL),
    ("flights_with_prime_delay", plan.FLIGHTS_WITH_PRIME_DELAY_SQL),
    ("delay_cause_report", plan.DELAY_CAUSE_REPORT_SQL),
    ("cancellation_report", plan.CANCELLATION_REPORT_SQL),
    ("flight_tables_load", plan.FLIGHT_TABLES_LOAD_SQL),
    ("airport_delay_stats_legacy", plan.AIRPORT_DELAY_STATS_LEGACY_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(plan, name)(spark, folder), folder, sql)


def test_report_is_sorted(spark, odd):
    rows = plan.airline_report(spark, odd).collect()
    keys = [(r.arrive_delay_rate, r.cancellation_rate, r.depart_delay_rate) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (0, 5), (3, 0), (-5, 10)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up("a", "b")).collect()]
    assert got == [0.15, 0.13, 0.0, None, -0.5]


def test_unknown_airline_keeps_null_name(spark):
    flights = spark.createDataFrame(
        [(1, 10, 5, False), (2, None, None, True), (2, -3, 20, False)],
        "airline_code int, depart_delay int, arrive_delay int, is_cancelled boolean")
    airlines = spark.createDataFrame([(1, "One Air: OA")], "code int, description string")
    rows = {r.airline_code: r for r in ops.airline_report(flights, airlines).collect()}
    assert rows[2].description is None
    assert rows[2].num_flights == 2 and rows[2].num_cancelled == 1
    assert rows[2].avg_depart_delay == -3.0 and rows[2].avg_arrive_delay == 20.0
    assert rows[1].depart_delay_rate == 1.0


def test_prime_filter_values(spark):
    df = spark.createDataFrame([(-7.0,), (0.0,), (1.0,), (2.0,), (3.0,), (7.9,), (9.0,), (25.0,),
                                (None,), (49.0,), (97.0,), (-1.0,)], "x double")
    got = [r.x for r in df.where(is_prime("x")).collect()]
    assert got == [-7.0, 2.0, 3.0, 7.9, 97.0]


def test_flights_per_day_counts_january_only(spark):
    rows = [(datetime.date(2014, 1, d % 28 + 1), "SFO") for d in range(62)]
    rows += [(datetime.date(2014, 2, 1), "SFO"), (datetime.date(2013, 1, 5), "SFO")]
    df = spark.createDataFrame(rows, "flight_date date, origin string")
    start = F.make_date(F.lit(2014), F.lit(1), F.lit(1))
    jan = df.where((F.col("flight_date") >= start) & (F.col("flight_date") < F.add_months(start, 1)))
    got = jan.groupBy("origin").agg((F.count(F.lit(1)) / 31.0).alias("p")).collect()[0].p
    assert got == 2.0


def test_loading_twice_replaces_contents(spark, small):
    plan.flight_tables_load(spark, small)
    plan.flight_tables_load(spark, small)
    n = spark.read.parquet(f"{small}/flights.parquet").count()
    assert spark.table("flight_data.flights").count() == n


def test_late_arrivals_are_predicted_better_than_by_their_share(spark, small):
    (row,) = plan.late_arrival_model(spark, small).collect()
    flights = spark.read.parquet(f"{small}/flights.parquet").where("depart_delta is not null and arrive_delay is not null")
    test = flights.where("flight_date >= '2014-10-01'")
    assert (row.n_train + row.n_test, row.n_test) == (flights.count(), test.count())
    assert row.n_late == test.where("arrive_delay >= 15").count() and 0 < row.brier < row.base_brier


def test_late_arrival_model_scores_unseen_airports_and_empty_sides(spark, small):
    flights = spark.read.parquet(f"{small}/flights.parquet").where("depart_delta is not null and arrive_delay is not null")
    model = ops.late_arrival_model(flights)
    new = flights.limit(5).withColumn("origin", F.lit("unseen")).withColumn("airline_code", F.lit(-1))
    assert all(0 <= r.chance <= 1 for r in ops.late_arrival_chance(model, new).collect())
    for since, sides in (("1900-01-01", (0, flights.count())), ("2100-01-01", (flights.count(), 0))):
        (row,) = plan.late_arrival_model(spark, small, since).collect()
        assert ((row.n_train, row.n_test), row.brier, row.base_brier) == (sides, None, None)


def test_lookup_tables_are_replaced_on_every_run(spark, odd):
    first = [sorted(map(tuple, t.collect())) for t in plan.load_lookup_tables(spark, odd)]
    assert first == [sorted(map(tuple, t.collect())) for t in plan.load_lookup_tables(spark, odd)]
    assert first[1] == plan.CANCELLATION_REASONS and len(first[0]) > 10
    assert {"carriers", "cancellation_reasons"} <= {t.name for t in spark.catalog.listTables(plan.FLIGHT_DATABASE)}
