"""User-written Python functions run on the cluster by ``operators.custom``: a mapper, combiner and
reducer over ``corpus_lines`` (the classic word count), aggregates with a mergeable state over
``ratings``, scalar functions over ``parking``, a row mapper over ``flights`` and a group reducer over
``purchases``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.custom import (aggregate_states, apply_scalar, combine_by_key, flat_map_rows, map_reduce,
                                     reduce_groups)
from quarry.operators.joins import join_per_key
from quarry.sources.files import read_table

_WHITESPACE = re.compile(r"[ \t\r\n\x0b\f]+")


def word_mapper(record: dict):
    """Emits (word, 1) for every whitespace-separated word of the line."""
    for word in _WHITESPACE.split(record["value"] or ""):
        if word:
            yield word, 1


def sum_values(key, values):
    """Combiner and reducer: one (key, total) pair."""
    yield key, sum(values)


def custom_map_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every corpus line by the user-written mapper, combiner and reducer."""
    lines = read_table(spark, folder, "corpus_lines").select("value")
    return map_reduce(lines, word_mapper, sum_values, combiner=sum_values)


def custom_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's mean rating by a user-written aggregate, whose (sum, count) states are merged."""
    rated = read_table(spark, folder, "ratings").where("rating is not null")
    return combine_by_key(
        rated, "movie_id", "rating", create=lambda v: (v, 1), merge_value=lambda s, v: (s[0] + v, s[1] + 1),
        merge_states=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda s: s[0] / s[1],
        result_type="double").withColumnRenamed("result", "mean_rating")


def capacity_class(capacity: str | None) -> str:
    """How large a parking site is, from its capacity as text."""
    if not re.fullmatch("[0-9]{1,9}", capacity or ""):
        return "unknown"
    return "small" if int(capacity) < 10 else "medium" if int(capacity) < 100 else "large"


def custom_capacity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The size class of every parking site by a user-written scalar function."""
    sites = read_table(spark, folder, "parking").select("facility_id", "regcap")
    return apply_scalar(sites, capacity_class, "regcap", "string", "capacity_class")


GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"
_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def geohash(latitude: float, longitude: float, length: int = 7) -> str:
    """The standard code of a point: longitude and latitude are halved in turn, and each five halvings
    choose a character."""
    ranges, values, code, bits = [[-180.0, 180.0], [-90.0, 90.0]], (longitude, latitude), "", 0
    for i in range(5 * length):
        low, high = ranges[i % 2]
        middle = (low + high) / 2
        upper = values[i % 2] >= middle
        ranges[i % 2] = [middle, high] if upper else [low, middle]
        bits = bits * 2 + upper
        if i % 5 == 4:
            code, bits = code + GEOHASH_DIGITS[bits], 0
    return code


def location_geohash(location: dict | None) -> str | None:
    """The geohash of a location written as two decimal numbers; None without a usable point."""
    if not location or location["needs_recoding"]:
        return None
    written = location["latitude"] or "", location["longitude"] or ""
    if not all(map(_DECIMAL.fullmatch, written)):
        return None
    latitude, longitude = map(float, written)
    return geohash(latitude, longitude) if abs(latitude) <= 90 and abs(longitude) <= 180 else None


def parking_geohash(spark: SparkSession, folder: str) -> DataFrame:
    """Every parking site's geohash, by a user-written function over the location column."""
    sites = read_table(spark, folder, "parking").select("facility_id", "location_1")
    return apply_scalar(sites, location_geohash, "location_1", "string", "geohash").drop("location_1")


def custom_mergeable_aggregate(spark: SparkSession, folder: str, start: Callable = lambda: (0.0, 0),
                               add: Callable = lambda s, v: (s[0] + v, s[1] + 1),
                               merge: Callable = lambda a, b: (a[0] + b[0], a[1] + b[1]),
                               finish: Callable = lambda s: (s[0] / s[1], s[1]),
                               schema: str = "avg_rating double, n bigint") -> DataFrame:
    """The ratings by age of the rater, aggregated by the user's own state functions; by default the mean
    and the number of ratings. Ratings of users without a profile are left out."""
    ages = read_table(spark, folder, "raters").select("user_id", "age")
    rated = join_per_key(read_table(spark, folder, "ratings").select("user_id", "rating"), ages, ["user_id"])
    return aggregate_states(rated, "age", "rating", start, add, merge, finish, schema)


def airport_movements(flight: dict) -> Iterator[tuple]:
    """The departure and the arrival of a flight that took place."""
    if not flight["is_cancelled"]:
        for airport, kind, at in (("origin", "departure", "depart"), ("dest", "arrival", "arrive")):
            yield (flight[airport], flight["flight_date"], flight["airline_code"], kind,
                   flight[f"{at}_time"], flight[f"{at}_delta"])


def custom_row_mapper(spark: SparkSession, folder: str, mapper: Callable[[dict], Iterable[tuple]] = airport_movements,
                      schema: str = "airport string, flight_date date, airline_code int, movement string, "
                                    "time int, delta int") -> DataFrame:
    """What a user-written mapper makes of every flight; by default its airport movements."""
    return flat_map_rows(read_table(spark, folder, "flights"), mapper, schema)


def days_between_orders(customer: int | None, rows: Iterable[dict]) -> Iterator[tuple]:
    """Each order time of a customer after the first, with the full days since the one before. Rows come by
    date as text, which is the order of well-formed times too."""
    before = None
    for row in rows:
        text = row["date"] or ""
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            continue
        try:
            at = datetime.fromisoformat(text)
        except ValueError:  # such as 30 February
            continue
        if before and at > before:
            yield customer, at, (at - before).days
        before = at


def custom_group_reducer(spark: SparkSession, folder: str, reducer: Callable = days_between_orders,
                         schema: str = "customer_id bigint, ordered_at timestamp_ntz, days_since int") -> DataFrame:
    """What a user-written reducer makes of each customer's purchases, which it gets by date; by default
    the days between successive orders."""
    return reduce_groups(read_table(spark, folder, "purchases"), ["customer_id"], reducer, schema, order=("date",))


CUSTOM_MEAN_RATINGS_SQL = """
SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

CUSTOM_CAPACITY_CLASSES_SQL = """
SELECT facility_id, regcap,
       CASE WHEN regcap IS NULL OR NOT regexp_full_match(regcap, '[0-9]{1,9}') THEN 'unknown'
            WHEN CAST(regcap AS INTEGER) < 10 THEN 'small'
            WHEN CAST(regcap AS INTEGER) < 100 THEN 'medium' ELSE 'large' END AS capacity_class
FROM parking
"""

CUSTOM_MERGEABLE_AGGREGATE_SQL = """
SELECT age, avg(rating) AS avg_rating, count(*) AS n FROM ratings JOIN raters USING (user_id) GROUP BY age
"""

CUSTOM_ROW_MAPPER_SQL = """
SELECT origin AS airport, flight_date, airline_code, 'departure' AS movement, depart_time AS time,
       depart_delta AS delta FROM flights WHERE is_cancelled IS NOT TRUE
UNION ALL
SELECT dest, flight_date, airline_code, 'arrival', arrive_time, arrive_delta
FROM flights WHERE is_cancelled IS NOT TRUE
"""

CUSTOM_GROUP_REDUCER_SQL = """
WITH times AS (
  SELECT DISTINCT customer_id, TRY_CAST(date AS TIMESTAMP) AS ordered_at FROM purchases
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
  ordered AS (
  SELECT *, lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS before
  FROM times WHERE ordered_at IS NOT NULL)
SELECT customer_id, ordered_at, CAST(floor(date_diff('second', before, ordered_at) / 86400) AS INTEGER) AS days_since
FROM ordered WHERE before IS NOT NULL
"""
