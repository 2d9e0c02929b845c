"""A forecast of next month's demand for every product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import parse_strict_datetime
from quarry.operators.regression import linear_score
from quarry.operators.retail import month_number
from quarry.session import ensure_checkpoint_dir

# Lengths in months of the periods whose mean demand the forecast weighs; None is all time.
PERIODS = (1, 3, 12, None)


def _ordered_between(start: Column, end: Column) -> Column:
    """Order lines of a product from month ``start`` up to but not including month ``end``."""
    inside = F.filter("counts", lambda c: (c["month"] >= start) & (c["month"] < end))
    return F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, c: total + c["n"])


def demand_forecast(purchases: DataFrame, month: str = "2014-12", learn_months: int = 12, item: str = "upc") -> DataFrame:
    """For every product ordered before ``month`` (yyyy-MM): the forecast number of its order lines in that month,
    the true number, and the number in the month before.

    The forecast is a weighted sum of the product's mean monthly demand over the last month, quarter, year and all
    time. The weights are fitted by least squares to the ``learn_months`` months before, each predicted from what was
    known by then; where only one month is known, demand is expected to stay as it was. Rows without a strict, real
    date are skipped."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    ensure_checkpoint_dir(purchases.sparkSession)
    year, number = month.split("-")
    target = int(year) * 12 + int(number) - 1
    dated = purchases.select(item, month_number(parse_strict_datetime("date")).alias("month")).where(F.col("month") <= target)
    monthly = dated.groupBy(item, "month").agg(F.count("*").alias("n"))
    products = (monthly.groupBy(item).agg(F.collect_list(F.struct("month", "n")).alias("counts"))
                .withColumn("first", F.array_min("counts")["month"]).where(F.col("first") < target).checkpoint())
    start = products.agg(F.min("first")).first()[0]
    if start is None:
        start = target - 1

    def known_by(at: Column) -> Column:
        since = [F.lit(start) if p is None else F.greatest(at - p, F.lit(start)) for p in PERIODS]
        return F.array(*[_ordered_between(s, at) / (at - s) for s in since])

    at = F.col("at")
    past = (products.withColumn("at", F.explode(F.sequence(F.lit(max(start + 1, target - learn_months)), F.lit(target))))
            .where((at < target) & (F.col("first") < at))
            .select(array_to_vector(known_by(at)).alias("features"), _ordered_between(at, at + 1).cast("double").alias("label")))
    weights, intercept = [1.0] + [0.0] * (len(PERIODS) - 1), 0.0
    if not past.isEmpty():
        model = LinearRegression(regParam=1e-3, solver="normal").fit(past)
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    now = F.lit(target)
    return linear_score(products.withColumn("known", known_by(now)), "known", weights, intercept).select(
        item, F.greatest("prediction", F.lit(0.0)).alias("forecast"), _ordered_between(now, now + 1).alias("n_actual"),
        _ordered_between(now - 1, now).alias("n_before"))
