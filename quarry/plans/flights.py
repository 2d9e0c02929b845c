"""Flight database queries: airline delay reports and per-airport statistics.

Each query takes a session and the folder holding the ``flights`` and ``airlines`` Parquet
tables. The ``*_SQL`` constants state the same results in plain SQL over tables of those names;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, StringType, StructField,
                               StructType)

from quarry.functions.numbers import is_prime
from quarry.operators import flights as ops
from quarry.operators.stats import default_unparseable, describe_by_key, mean_by_key
from quarry.session import scratch_path, shared_path
from quarry.sources import catalog
from quarry.sources.files import read_table
from quarry.sources.sinks import sink_key_value

FLIGHT_DATABASE = "flight_data"

# Column names and types of the flight database's two tables, in table order.
FLIGHTS_SCHEMA = StructType([
    StructField("flight_date", DateType()), StructField("airline_code", IntegerType()),
    StructField("carrier_code", StringType()), StructField("origin", StringType()),
    StructField("dest", StringType()), StructField("depart_time", IntegerType()),
    StructField("depart_delta", IntegerType()), StructField("depart_delay", IntegerType()),
    StructField("arrive_time", IntegerType()), StructField("arrive_delta", IntegerType()),
    StructField("arrive_delay", IntegerType()), StructField("is_cancelled", BooleanType()),
    StructField("cancellation_code", StringType()), StructField("distance", IntegerType()),
    StructField("carrier_delay", IntegerType()), StructField("weather_delay", IntegerType()),
    StructField("nas_delay", IntegerType()), StructField("security_delay", IntegerType()),
    StructField("late_aircraft_delay", IntegerType()),
])
AIRLINES_SCHEMA = StructType([StructField("code", IntegerType()),
                              StructField("description", StringType())])
LOOKUP_SCHEMA = StructType([StructField("code", StringType()), StructField("description", StringType())])
CANCELLATION_REASONS = [("A", "Carrier"), ("B", "Weather"), ("C", "National Air System"), ("D", "Security")]


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def _typed(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    return read_table(spark, folder, table).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _flight_table(spark: SparkSession, table: str, schema: StructType) -> str:
    """The name of a table of the flight database, which is created if absent."""
    app = spark.sparkContext.applicationId
    location = shared_path(spark, f"warehouse-{app}/{FLIGHT_DATABASE}.db/{table}")
    return catalog.create_table(spark, FLIGHT_DATABASE, table, schema, location)


def _load_flight_tables(spark: SparkSession, folder: str) -> None:
    """Create the flight database and its typed tables if absent, then replace their contents
    from the input folder."""
    for table, schema in (("flights", FLIGHTS_SCHEMA), ("airlines", AIRLINES_SCHEMA)):
        catalog.load_overwrite(_typed(spark, folder, table, schema), _flight_table(spark, table, schema))


def flight_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load the flight database, then describe its two tables column by column."""
    _load_flight_tables(spark, folder)
    return catalog.describe_tables(spark, FLIGHT_DATABASE, ["flights", "airlines"])


def airline_report(spark: SparkSession, folder: str) -> DataFrame:
    """The headline report (see ``operators.flights``) over the folder's own flights and airlines, typed
    as in the flight database. The database's tables are created if absent, but not loaded: the report reads
    the folder, and leaves alone what others may have loaded."""
    for table, schema in (("flights", FLIGHTS_SCHEMA), ("airlines", AIRLINES_SCHEMA)):
        _flight_table(spark, table, schema)
    return ops.airline_report(_typed(spark, folder, "flights", FLIGHTS_SCHEMA),
                              _typed(spark, folder, "airlines", AIRLINES_SCHEMA))


def load_lookup_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Create and load the flight database's tables ``carriers`` and ``cancellation_reasons``. Carriers come
    from the airline descriptions ("Name: XX"); of equal codes the one with the lowest airline code stays."""
    named = F.regexp_extract("description", r"(?s)\A(.*): ([^ ]*)", 1)
    code = F.regexp_extract("description", r"(?s)\A(.*): ([^ ]*)", 2)
    carriers = (read_table(spark, folder, "airlines").where(F.col("description").contains(": "))
                .groupBy(code.alias("carrier")).agg(F.min_by(named, "code").alias("description")))
    reasons = spark.createDataFrame(CANCELLATION_REASONS, LOOKUP_SCHEMA)
    return tuple(catalog.load_overwrite(rows, _flight_table(spark, table, LOOKUP_SCHEMA))
                 for table, rows in (("carriers", carriers), ("cancellation_reasons", reasons)))


def cancellation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why each carrier cancels flights, with names from the database's two lookup tables."""
    return ops.cancellations(_flights(spark, folder), *load_lookup_tables(spark, folder))


def delay_cause_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which causes make each airline late, month by month."""
    return ops.delay_causes(_flights(spark, folder))


def late_arrival_model(spark: SparkSession, folder: str, test_from: str = "2014-10-01") -> DataFrame:
    """How well late arrivals are predicted at departure: the model learns from flights before ``test_from``
    and is tested on the others. ``brier`` is the mean squared error of its chances, and ``base_brier`` that of
    the share of late flights among those learned from; both are NULL where either side has no flights."""
    used = _flights(spark, folder).where("depart_delta is not null and arrive_delay is not null")
    train, test = used.where(F.col("flight_date") < test_from), used.where(F.col("flight_date") >= test_from)
    n_train, n_late = train.agg(F.count("*"), F.count_if(F.col("arrive_delay") >= 15)).first()
    if n_train:
        scored = ops.late_arrival_chance(ops.late_arrival_model(train), test)
    else:
        scored = test.select((F.col("arrive_delay") >= 15).cast("double").alias("late"), F.lit(None).cast("double").alias("chance"))
    share = F.lit(n_late / n_train if n_train else None).cast("double")
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_test"), F.count_if(F.col("late") == 1).alias("n_late"),
        F.avg((F.col("chance") - F.col("late")) ** 2).alias("brier"), F.avg((share - F.col("late")) ** 2).alias("base_brier"))


def airline_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per airline, busiest first."""
    return ops.airline_flight_counts(_flights(spark, folder))


def airline_delay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, delays and cancellations per airline."""
    return ops.airline_delay_counts(_flights(spark, folder))


def airline_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Delay and cancellation counts and rates per airline, worst cancellation record first."""
    return ops.airline_delay_rates(_flights(spark, folder))


def airline_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delay rates plus unrounded mean delays per airline."""
    return ops.airline_delay_profile(_flights(spark, folder))


def airport_mean_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per origin, skipping unusable (NULL) delays, stored as tab-separated
    key and value text."""
    means = mean_by_key(_flights(spark, folder), ["origin"], F.col("arrive_delay").cast("double"),
                        out="avg_arrive_delay")
    return sink_key_value(means, scratch_path(spark, "airport_mean_arrival_delay"), sep="\t")


def airport_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-delay summary per origin with unusable delays read as 0, stored as delimited text."""
    flights = _flights(spark, folder).select(
        "origin", default_unparseable(F.col("arrive_delay"), 0.0).alias("arrive_delay"))
    stats = describe_by_key(flights, "origin", "arrive_delay",
                            names=("n", "mean", "stddev", "min_delay", "max_delay"))
    return sink_key_value(stats, scratch_path(spark, "airport_delay_stats"), sep="\t")


def airport_delay_stats_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The per-origin summary with the legacy deviation formula sqrt(population variance - 1),
    deviation and mean NULL where that is negative; for comparing with reports made with that
    formula."""
    flights = _flights(spark, folder).select(
        "origin", default_unparseable(F.col("arrive_delay"), 0.0).alias("arrive_delay"))
    return describe_by_key(flights, "origin", "arrive_delay", legacy_stddev=True,
                           names=("n", "mean", "stddev", "min_delay", "max_delay"))


def airport_flights_per_day(spark: SparkSession, folder: str, year: int = 2014, month: int = 1,
                            days: int = 31) -> DataFrame:
    """Average flights per day for each origin over one month (pushed down as a date range)."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    flights = _flights(spark, folder).where(
        (F.col("flight_date") >= start) & (F.col("flight_date") < F.add_months(start, 1)))
    return flights.groupBy("origin").agg(
        (F.count(F.lit(1)) / F.lit(float(days))).alias("flights_per_day"))


def flights_with_prime_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose signed departure delta has a prime absolute value."""
    flights = _flights(spark, folder)
    return flights.where(F.coalesce(is_prime("depart_delta"), F.lit(False)))


_COUNTS_SQL = """
    SELECT airline_code,
           count(*) AS num_flights,
           count(*) FILTER (WHERE depart_delay > 0) AS num_depart_delays,
           count(*) FILTER (WHERE arrive_delay > 0) AS num_arrive_delays,
           count(*) FILTER (WHERE is_cancelled) AS num_cancelled,
           CAST(sum(depart_delay) AS BIGINT) AS sum_depart, count(depart_delay) AS n_depart,
           CAST(sum(arrive_delay) AS BIGINT) AS sum_arrive, count(arrive_delay) AS n_arrive
    FROM flights GROUP BY airline_code
"""


def _rate(a: str) -> str:
    return f"CAST((200 * {a} + num_flights) // (2 * num_flights) AS DOUBLE) / 100"


def _rounded_mean(s: str, n: str) -> str:
    return (f"CASE WHEN {n} = 0 THEN NULL WHEN {s} < 0 "
            f"THEN -CAST((2 * (-{s}) + {n}) // (2 * {n}) AS DOUBLE) "
            f"ELSE CAST((2 * {s} + {n}) // (2 * {n}) AS DOUBLE) END")


AIRLINE_FLIGHT_COUNTS_SQL = """
SELECT airline_code, count(*) AS num_flights FROM flights
GROUP BY airline_code ORDER BY num_flights DESC
"""

AIRLINE_DELAY_COUNTS_SQL = f"""
SELECT airline_code, num_flights, num_depart_delays, num_arrive_delays, num_cancelled
FROM ({_COUNTS_SQL}) c
"""

AIRLINE_DELAY_RATES_SQL = f"""
SELECT airline_code, num_flights, num_depart_delays, {_rate('num_depart_delays')} AS depart_delay_rate,
       num_arrive_delays, {_rate('num_arrive_delays')} AS arrive_delay_rate,
       num_cancelled, {_rate('num_cancelled')} AS cancellation_rate
FROM ({_COUNTS_SQL}) c
ORDER BY cancellation_rate DESC, arrive_delay_rate DESC, depart_delay_rate DESC
"""

AIRLINE_DELAY_PROFILE_SQL = f"""
SELECT airline_code, num_flights, num_depart_delays, {_rate('num_depart_delays')} AS depart_delay_rate,
       CAST(sum_depart AS DOUBLE) / n_depart AS avg_depart_delay,
       num_arrive_delays, {_rate('num_arrive_delays')} AS arrive_delay_rate,
       CAST(sum_arrive AS DOUBLE) / n_arrive AS avg_arrive_delay,
       num_cancelled, {_rate('num_cancelled')} AS cancellation_rate
FROM ({_COUNTS_SQL}) c
ORDER BY cancellation_rate DESC, arrive_delay_rate DESC, depart_delay_rate DESC
"""

AIRLINE_REPORT_SQL = f"""
SELECT c.airline_code, a.description, num_flights, num_depart_delays,
       {_rate('num_depart_delays')} AS depart_delay_rate,
       {_rounded_mean('sum_depart', 'n_depart')} AS avg_depart_delay,
       num_arrive_delays, {_rate('num_arrive_delays')} AS arrive_delay_rate,
       {_rounded_mean('sum_arrive', 'n_arrive')} AS avg_arrive_delay,
       num_cancelled, {_rate('num_cancelled')} AS cancellation_rate
FROM ({_COUNTS_SQL}) c LEFT JOIN airlines a ON c.airline_code = a.code
ORDER BY arrive_delay_rate DESC, cancellation_rate DESC, depart_delay_rate DESC
"""

FLIGHT_TABLES_LOAD_SQL = """
SELECT DISTINCT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('flights', 'airlines')
"""

AIRPORT_MEAN_ARRIVAL_DELAY_SQL = """
SELECT origin, avg(arrive_delay) AS avg_arrive_delay FROM flights
WHERE arrive_delay IS NOT NULL GROUP BY origin
"""

AIRPORT_DELAY_STATS_SQL = """
SELECT origin, count(*) AS n, avg(coalesce(arrive_delay, 0)) AS mean,
       stddev_samp(coalesce(arrive_delay, 0)) AS stddev,
       CAST(min(coalesce(arrive_delay, 0)) AS DOUBLE) AS min_delay,
       CAST(max(coalesce(arrive_delay, 0)) AS DOUBLE) AS max_delay
FROM flights GROUP BY origin
"""

AIRPORT_DELAY_STATS_LEGACY_SQL = """
SELECT origin, count(*) AS n,
       CASE WHEN var_pop(coalesce(arrive_delay, 0)) >= 1 THEN avg(coalesce(arrive_delay, 0)) END AS mean,
       CASE WHEN var_pop(coalesce(arrive_delay, 0)) >= 1
            THEN sqrt(var_pop(coalesce(arrive_delay, 0)) - 1) END AS stddev,
       CAST(min(coalesce(arrive_delay, 0)) AS DOUBLE) AS min_delay,
       CAST(max(coalesce(arrive_delay, 0)) AS DOUBLE) AS max_delay
FROM flights GROUP BY origin
"""

AIRPORT_FLIGHTS_PER_DAY_SQL = """
SELECT origin, count(*) / 31.0 AS flights_per_day FROM flights
WHERE flight_date >= DATE '2014-01-01' AND flight_date < DATE '2014-02-01'
GROUP BY origin
"""

FLIGHTS_WITH_PRIME_DELAY_SQL = """
SELECT * FROM flights
WHERE depart_delta IS NOT NULL AND abs(depart_delta) >= 2
  AND NOT EXISTS (SELECT 1 FROM range(2, CAST(floor(sqrt(abs(depart_delta))) AS BIGINT) + 1) r(d)
                  WHERE abs(depart_delta) % d = 0)
"""

DELAY_CAUSE_REPORT_SQL = """
WITH minutes AS (
  UNPIVOT (SELECT airline_code, year(flight_date)::INT AS year, month(flight_date)::INT AS month,
                  greatest(coalesce(carrier_delay, 0), 0) AS carrier, greatest(coalesce(weather_delay, 0), 0) AS weather,
                  greatest(coalesce(nas_delay, 0), 0) AS nas, greatest(coalesce(security_delay, 0), 0) AS security,
                  greatest(coalesce(late_aircraft_delay, 0), 0) AS late_aircraft FROM flights)
  ON carrier, weather, nas, security, late_aircraft INTO NAME cause VALUE m),
  sums AS (SELECT airline_code, year, month, cause, count(*) FILTER (WHERE m > 0) AS n_flights, sum(m)::BIGINT AS minutes
           FROM minutes GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY airline_code, year, month), 0) AS share FROM sums
"""

CANCELLATION_REPORT_SQL = """
WITH carriers AS (
  SELECT code, arg_min(description, n) AS description
  FROM (SELECT regexp_extract(description, '(?s)^(.*): ([^ ]*)', 2) AS code, code AS n,
               regexp_extract(description, '(?s)^(.*): ([^ ]*)', 1) AS description
        FROM airlines WHERE contains(description, ': ')) a
  GROUP BY code),
  reasons AS (FROM (VALUES ('A', 'Carrier'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security')) r(code, description)),
  counted AS (SELECT carrier_code, cancellation_code, count(*) AS n_cancelled FROM flights WHERE is_cancelled GROUP BY ALL)
SELECT carrier_code, cancellation_code, c.description AS carrier, r.description AS reason, n_cancelled,
       n_cancelled / sum(n_cancelled) OVER (PARTITION BY carrier_code) AS share
FROM counted LEFT JOIN carriers c ON c.code = carrier_code LEFT JOIN reasons r ON r.code = cancellation_code
"""
