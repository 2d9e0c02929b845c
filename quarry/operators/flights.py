"""Delays and cancellations: measures per airline, causes, reasons, and a model of late arrivals.

All measures of an airline come from one aggregation, so the flights are scanned once and
shuffled once (after a map-side partial aggregation, which also absorbs a dominant airline).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import mean_half_up, ratio_half_up


def _counts(flights: DataFrame, key: str, with_sums: bool = False) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("num_flights"),
        F.count_if(F.col("depart_delay") > 0).alias("num_depart_delays"),
        F.count_if(F.col("arrive_delay") > 0).alias("num_arrive_delays"),
        F.count_if(F.col("is_cancelled")).alias("num_cancelled"),
    ]
    if with_sums:
        aggs += [F.sum(F.col("depart_delay").cast("bigint")).alias("_sum_depart"),
                 F.count("depart_delay").alias("_n_depart"),
                 F.sum(F.col("arrive_delay").cast("bigint")).alias("_sum_arrive"),
                 F.count("arrive_delay").alias("_n_arrive")]
    return flights.groupBy(key).agg(*aggs)


def airline_flight_counts(flights: DataFrame, key: str = "airline_code") -> DataFrame:
    """Flights per airline, busiest first."""
    return (flights.groupBy(key).agg(F.count(F.lit(1)).alias("num_flights"))
            .orderBy(F.desc("num_flights")))


def airline_delay_counts(flights: DataFrame, key: str = "airline_code") -> DataFrame:
    """Flights, departure delays, arrival delays (delay > 0; NULL is not delayed) and
    cancellations per airline."""
    return _counts(flights, key)


def _with_rates(df: DataFrame) -> DataFrame:
    return (df.withColumn("depart_delay_rate", ratio_half_up("num_depart_delays", "num_flights"))
            .withColumn("arrive_delay_rate", ratio_half_up("num_arrive_delays", "num_flights"))
            .withColumn("cancellation_rate", ratio_half_up("num_cancelled", "num_flights")))


def airline_delay_rates(flights: DataFrame, key: str = "airline_code") -> DataFrame:
    """Counts plus rates rounded half up to two places, worst cancellation record first."""
    return (_with_rates(_counts(flights, key))
            .select(key, "num_flights", "num_depart_delays", "depart_delay_rate",
                    "num_arrive_delays", "arrive_delay_rate", "num_cancelled", "cancellation_rate")
            .orderBy(F.desc("cancellation_rate"), F.desc("arrive_delay_rate"),
                     F.desc("depart_delay_rate")))


def airline_delay_profile(flights: DataFrame, key: str = "airline_code") -> DataFrame:
    """Rates plus the unrounded mean departure and arrival delays (NULL delays skipped)."""
    df = _with_rates(_counts(flights, key, with_sums=True))
    return (df.select(key, "num_flights", "num_depart_delays", "depart_delay_rate",
                      (F.col("_sum_depart") / F.col("_n_depart")).alias("avg_depart_delay"),
                      "num_arrive_delays", "arrive_delay_rate",
                      (F.col("_sum_arrive") / F.col("_n_arrive")).alias("avg_arrive_delay"),
                      "num_cancelled", "cancellation_rate")
            .orderBy(F.desc("cancellation_rate"), F.desc("arrive_delay_rate"),
                     F.desc("depart_delay_rate")))


def airline_report(flights: DataFrame, airlines: DataFrame, key: str = "airline_code",
                   code: str = "code") -> DataFrame:
    """The headline report: per-airline counts, rates and whole-minute mean delays, named from
    the airline table (unknown codes keep a NULL name), worst arrival record first.

    The flights are aggregated before the join, so only one row per airline meets the names;
    the airline table is broadcast when it is proven small.
    """
    measures = _with_rates(_counts(flights, key, with_sums=True))
    names = airlines.select(F.col(code).alias("_code"), "description")
    joined = measures.join((names), measures[key] == F.col("_code"), "left")
    return (joined.select(
        key, "description", "num_flights", "num_depart_delays", "depart_delay_rate",
        mean_half_up("_sum_depart", "_n_depart").alias("avg_depart_delay"),
        "num_arrive_delays", "arrive_delay_rate",
        mean_half_up("_sum_arrive", "_n_arrive").alias("avg_arrive_delay"),
        "num_cancelled", "cancellation_rate")
        .orderBy(F.desc("arrive_delay_rate"), F.desc("cancellation_rate"),
                 F.desc("depart_delay_rate")))


CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def delay_causes(flights: DataFrame, key: str = "airline_code", date: str = "flight_date") -> DataFrame:
    """Per airline and month, one row for each cause of delay: flights delayed by it, their minutes, and
    its share of all minutes (NULL where there are none). NULL and negative minutes count as 0."""
    minutes = {c: F.greatest(F.coalesce(f"{c}_delay", F.lit(0)), F.lit(0)) for c in CAUSES}
    sums = flights.groupBy(key, F.year(date).alias("year"), F.month(date).alias("month")).agg(
        *[F.sum(m).alias(f"{c}_minutes") for c, m in minutes.items()],
        *[F.count_if(m > 0).alias(f"{c}_flights") for c, m in minutes.items()])
    total = sum(F.col(f"{c}_minutes") for c in CAUSES)
    rows = [F.struct(F.lit(c).alias("cause"), F.col(f"{c}_flights").alias("n_flights"), F.col(f"{c}_minutes").alias("minutes"),
                     F.try_divide(f"{c}_minutes", total).alias("share")) for c in CAUSES]
    return sums.select(key, "year", "month", F.inline(F.array(*rows)))


def cancellations(flights: DataFrame, carriers: DataFrame, reasons: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and reason, named from the two lookup tables (code, description),
    with the reason's share of the carrier's cancellations. Flights are counted before they meet the names."""
    counted = (flights.where("is_cancelled").groupBy("carrier_code", "cancellation_code")
               .agg(F.count("*").alias("n_cancelled")))
    share = F.col("n_cancelled") / F.sum("n_cancelled").over(Window.partitionBy("carrier_code"))
    return (counted.withColumn("share", share)
            .join(carriers.select(F.col("code").alias("carrier_code"), F.col("description").alias("carrier")), "carrier_code", "left")
            .join(reasons.select(F.col("code").alias("cancellation_code"), F.col("description").alias("reason")), "cancellation_code", "left")
            .select("carrier_code", "cancellation_code", "carrier", "reason", "n_cancelled", "share"))


def late_arrival_model(flights: DataFrame, late_minutes: int = 15, buckets: int = 4096):
    """A model of the chance that a flight arrives late, from what is known when it departs: the
    departure's delay and hour, the airline, both airports, the distance, and month and weekday. Airlines and
    airports are hashed into ``buckets`` features, so those that training never saw are scored as well.
    Returns the fitted pipeline; ``late_arrival_chance`` applies it."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    known = FeatureHasher(inputCols=["delay", "early", "distance", "delay_step", "hour", "airline", "from", "to", "month", "weekday"],
                          outputCol="features", numFeatures=buckets)
    model = LogisticRegression(labelCol="late", maxIter=40, regParam=1e-5)
    return Pipeline(stages=[known, model]).fit(_at_departure(flights, late_minutes))


def _at_departure(flights: DataFrame, late_minutes: int) -> DataFrame:
    delta = F.col("depart_delta")

    def category(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("unknown"))

    return flights.select(
        (F.col("arrive_delay") >= late_minutes).cast("double").alias("late"),
        (F.greatest(delta, F.lit(0)) / 60.0).alias("delay"), (F.least(delta, F.lit(0)) / 60.0).alias("early"),
        (F.coalesce("distance", F.lit(0)) / 1000.0).alias("distance"),
        category(F.floor(F.least(F.greatest(delta, F.lit(-20)), F.lit(60)) / 4)).alias("delay_step"),
        category(F.floor(F.col("depart_time") / 100)).alias("hour"), category(F.col("airline_code")).alias("airline"),
        category(F.col("origin")).alias("from"), category(F.col("dest")).alias("to"),
        category(F.month("flight_date")).alias("month"), category(F.dayofweek("flight_date")).alias("weekday"))


def late_arrival_chance(model, flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """One row per flight: ``late`` (1 or 0) and the model's ``chance``."""
    from pyspark.ml.functions import vector_to_array
    return model.transform(_at_departure(flights, late_minutes)).select(
        "late", vector_to_array("probability")[1].alias("chance"))
