"""Factorisation of ratings with a large rank, by alternating least squares over blocks of users and items.

A rating costs rank * rank operations in every half iteration. Here they are matrix products of NumPy over all
ratings of a user or item at once; Spark deals out the blocks and sends each one the factors that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.recommend import dense_index
from quarry.session import ensure_checkpoint_dir

# Rows with an id hold its ratings; rows without one hold the factors of ``others``.
_ROWS = "block int, id int, others array<int>, ratings array<double>, features array<float>"


def _messages(ids: np.ndarray, features: np.ndarray, others: list[np.ndarray], blocks: int, most: int = 5_000) -> pd.DataFrame:
    """The factors of ``ids`` for each block that has some of their ``others``, in rows of at most ``most`` factors."""
    needed = np.zeros((len(ids), blocks), bool)
    for row, rated in enumerate(others):
        needed[row, rated % blocks] = True
    out = []
    for block in range(blocks):
        rows = np.flatnonzero(needed[:, block])
        for some in (rows[start:start + most] for start in range(0, len(rows), most)):
            out.append((block, None, ids[some], None, features[some].ravel()))
    return pd.DataFrame(out, columns=["block", "id", "others", "ratings", "features"])


def _first_factors(rank: int, seed: int, blocks: int):
    """A function that draws a direction for every id; it depends only on the seed and the id."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rated in batches:
            ids = rated["id"].to_numpy(np.int32)
            features = np.stack([np.random.default_rng((seed, i)).standard_normal(rank) for i in ids.tolist()])
            features /= np.linalg.norm(features, axis=1, keepdims=True)
            yield _messages(ids, features.astype(np.float32), list(rated["others"]), blocks)
    return draw


def _solved(batches: Iterator[pd.DataFrame], rank: int, reg: float, most: int = 50_000):
    """For every id of a block: the id, its best factors given those of the others, its number of ratings, the
    squared error on them, and the others."""
    rows = pd.concat(batches)
    rated, sent = rows[rows["id"].notna()], rows[rows["id"].isna()]
    if rated.empty:
        return
    known = np.concatenate(sent["others"].to_numpy())
    factors = np.concatenate(sent["features"].to_numpy()).reshape(-1, rank)
    place = np.zeros(known.max() + 1, np.int32)
    place[known] = np.arange(len(known))
    all_others, all_ratings, ridge = rated["others"].to_numpy(), rated["ratings"].to_numpy(), reg * np.eye(rank)
    for i, rows in rated.groupby("id").indices.items():
        others, ratings = np.concatenate(all_others[rows]), np.concatenate(all_ratings[rows])
        square, target = np.zeros((rank, rank)), np.zeros(rank)
        for start in range(0, len(others), most):
            some = factors[place[others[start:start + most]]].astype(np.float64)
            square += some.T @ some
            target += ratings[start:start + most] @ some
        best = np.linalg.solve(square + len(others) * ridge, target)
        error = ratings @ ratings - 2 * best @ target + best @ square @ best
        yield i, best, len(others), max(0.0, error), others


def _next_factors(rank: int, reg: float, blocks: int):
    """A function that solves one block and sends the factors on to the blocks of the other side."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        solved = _solved(batches, rank, reg)
        while some := list(islice(solved, 5_000)):
            ids, features, _, _, others = zip(*some)
            yield _messages(np.array(ids, np.int32), np.array(features, np.float32), others, blocks)
    return solve


def _last_factors(rank: int, reg: float):
    """A function that solves one block and returns its factors with their errors."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        solved = _solved(batches, rank, reg)
        while some := list(islice(solved, 5_000)):
            yield pd.DataFrame([row[:4] for row in some], columns=["id", "features", "n", "squared_error"])
    return solve


def fit_users(ratings: DataFrame, user: str, item: str, rating: str, rank: int, iterations: int, reg: float, seed: int = 0,
              block_ratings: int = 10_000_000) -> DataFrame:
    """Explicit-feedback alternating least squares: (user, features, n, squared_error), one row per user with the
    number of its ratings and the model's squared error on them. Repeated ratings count each time, and ``reg`` is
    multiplied by the number of ratings of a user or item. The result doesn't depend on the size of the cluster.

    There is a block of users and one of items for every core, or several where a block would have over
    ``block_ratings`` ratings. A task solves one block and gets only the factors that its ratings refer to.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    if not ratings.where(F.col(user).isNull() | F.col(item).isNull() | F.col(rating).isNull() | F.isnan(rating)).isEmpty():
        raise ValueError("a rating has no user, item or value")
    users, items = [dense_index(ratings, side, ordered=True).checkpoint() for side in (user, item)]
    known = (ratings.join(users.withColumnRenamed("_idx", "u"), user).join(items.withColumnRenamed("_idx", "i"), item)
             .select("u", "i", F.col(rating).cast("double").alias("r")).checkpoint())
    n, cores = known.count(), spark.sparkContext.defaultParallelism
    blocks = min(cores, 1 + n // 50_000)
    blocks *= 1 + n // (blocks * block_ratings)

    def packed(side: str, other: str) -> DataFrame:
        """The ratings of an id in a few long rows, one for every million ids of the other side."""
        return (known.groupBy(F.col(side).alias("id"), F.floor(F.col(other) / 1_000_000).alias("_part"))
                .agg(F.collect_list(other).alias("others"), F.collect_list("r").alias("ratings"))
                .select((F.col("id") % blocks).cast("int").alias("block"), "id", "others", "ratings",
                        F.lit(None).cast("array<float>").alias("features")).checkpoint())

    def step(rated: DataFrame, sent: DataFrame, solve, schema: str = _ROWS) -> DataFrame:
        return rated.union(sent).repartitionById(blocks, "block").mapInPandas(solve, schema)

    by_user, by_item = packed("u", "i"), packed("i", "u")
    sent = by_user.mapInPandas(_first_factors(rank, seed, blocks), _ROWS)
    for turn in range(1, iterations + 1):
        sent = step(by_item, sent, _next_factors(rank, reg, blocks))
        if turn < iterations:
            sent = step(by_user, sent, _next_factors(rank, reg, blocks))
            if turn % 3 == 0:
                sent = sent.checkpoint()
    fitted = step(by_user, sent, _last_factors(rank, reg), "id int, features array<float>, n bigint, squared_error double")
    return (fitted.join(users.withColumnRenamed("_idx", "id"), "id").select(user, "features", "n", "squared_error"))


def training_error(fitted: DataFrame) -> DataFrame:
    """n and the mean squared error of the model on its own training rows, each once."""
    return fitted.agg(F.sum("n").alias("n"), (F.sum("squared_error") / F.sum("n")).alias("mse"))
