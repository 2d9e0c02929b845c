"""What identified visitors do over time: visits separated by inactivity, and steps taken in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.events import identified
from quarry.operators.joins import join_per_key
from quarry.session import ensure_checkpoint_dir


def visitor_sessions(events: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """One row per visit: an identified visitor's events that each come at most ``gap_ms`` after the
    one before. Events without a time are left out.

    Events within one slot of length ``gap_ms`` always belong together, so they are aggregated first,
    inside each task. What remains of a visitor is at most one row per slot, however busy the visitor is,
    and only these rows are put in order.
    """
    at = F.col("timestamp_ms")
    slots = (events.where(identified(events) & at.isNotNull())
             .groupBy("cid", (at - F.pmod(at, F.lit(gap_ms))).alias("slot"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("n"),
                  F.count_if(F.lower("action") == "purchase").alias("bought")))
    order = Window.partitionBy("cid").orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_ms, F.lit(True))
    return (slots.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(order))
            .groupBy("cid", "visit").agg(
                F.timestamp_millis(F.min("first")).alias("session_start"),
                F.timestamp_millis(F.max("last")).alias("session_end"),
                F.sum("n").alias("n_events"), F.sum("bought").alias("n_purchases"))
            .drop("visit"))


def step_times(events: DataFrame, keys: list[str], step: str, time: str, steps: list[str]) -> list[DataFrame]:
    """For each of the ordered steps, when it was reached: (keys, ``reached``). The first step is reached
    at its earliest event, each later one at its earliest event at or after the step before. The events of a
    key are spread over many tasks, and each gives back one time."""
    reached = []
    for name in steps:
        taken = events.where(F.col(step) == name).select(*keys, time)
        if reached:
            taken = join_per_key(taken, reached[-1], keys).where(F.col(time) >= F.col("reached"))
        reached.append(taken.groupBy(*keys).agg(F.min(time).alias("reached")))
    return reached


def conversion_funnel(events: DataFrame) -> DataFrame:
    """For each product, how many identified visitors viewed it, then put it in the cart, then bought it.
    Letter case of products and actions doesn't matter; events that lack a field are left out."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull()

    known = (events.where(identified(events) & present("timestamp_ms") & present("sku") & present("action"))
             .select("cid", F.upper("sku").alias("sku"), F.lower("action").alias("action"), "timestamp_ms"))
    steps = {"view": "n_viewed", "add_cart": "n_carted", "purchase": "n_purchased"}
    reached = [rows.select("sku", F.lit(name).alias("step")) for name, rows in zip(
        steps, step_times(known, ["cid", "sku"], "action", "timestamp_ms", list(steps)))]
    return (reduce(DataFrame.union, reached).groupBy("sku")
            .agg(*[F.count_if(F.col("step") == name).alias(out) for name, out in steps.items()]))


def abandoned_carts(events: DataFrame, as_of_ms: int | None = None, left_for_ms: int = 24 * 60 * 60 * 1000) -> DataFrame:
    """Products that an identified visitor put in the cart at least ``left_for_ms`` before ``as_of_ms`` and has
    neither removed nor bought since: (cid, sku, left_at). By default ``as_of_ms`` is the time of the latest event;
    later events are ignored. Where a product is added and taken out at the same time, it counts as taken out.
    Letter case of products and actions doesn't matter; events that lack a field are left out."""
    ensure_checkpoint_dir(events.sparkSession)
    at, action = F.col("timestamp_ms"), F.lower("action")
    known = events.where(identified(events) & at.isNotNull() & F.col("sku").isNotNull() & action.isNotNull())
    if as_of_ms is not None:
        known = known.where(at <= as_of_ms)
    step = F.when(action.isin("add_cart", "remove_cart", "purchase"), F.struct(at.alias("at"), (action != "add_cart").alias("gone")))
    carts = known.groupBy("cid", F.upper("sku").alias("sku")).agg(F.max(step).alias("step"), F.max(at).alias("seen")).checkpoint()
    if as_of_ms is None:
        as_of_ms = carts.agg(F.max("seen")).first()[0]
    return (carts.where(~F.col("step.gone") & (F.col("step.at") <= F.lit(as_of_ms) - left_for_ms))
            .select("cid", "sku", F.timestamp_millis("step.at").alias("left_at")))
