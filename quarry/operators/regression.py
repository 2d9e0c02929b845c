"""Linear models: scoring stored models, least squares and ridge with leave-one-out error.

Features arrive as an ``array<double>`` column (or named columns); a model's weights are plain
parameters. Fitting aggregates the Gram matrix on the executors (partial sums per partition,
then summed by a shuffle of its entries); only the (d+1)-by-(d+1) system is solved on the
driver, so the cost grows with rows only through distributed passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_rows(df: DataFrame, array_col: str, label: str, width: int, out: str = "x") -> DataFrame:
    """Rows with a label and at least ``width`` non-NULL leading elements; ``out`` holds those
    elements as doubles."""
    head = F.slice(F.col(array_col), 1, width)
    ok = (F.col(label).isNotNull() & (F.size(array_col) >= width) &
          ~F.exists(head, lambda v: v.isNull()))
    return (df.where(ok).withColumn(out, F.transform(head, lambda v: v.cast("double")))
            .withColumn(label, F.col(label).cast("double")))


def linear_score(df: DataFrame, features: str, weights: Sequence[float], intercept: float,
                 out: str = "prediction") -> DataFrame:
    """prediction = intercept + sum(weight_i * feature_i). Every row must have exactly as many
    features as there are weights."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    n = len(weights)
    checked = F.when(F.size(features) == n, F.col(features)).otherwise(
        F.raise_error(F.lit(f"a row does not have {n} features")))
    dot = F.aggregate(F.zip_with(checked, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return df.withColumn(out, F.lit(float(intercept)) + dot)


def positional_model(params: Sequence[float], width: int) -> tuple[list[float], float]:
    """Splits a stored positional model (weights, then the intercept); a model of any other
    length than width + 1 is rejected."""
    if len(params) != width + 1:
        raise ValueError(f"model has {len(params)} numbers; {width} weights and an intercept expected")
    return list(params[:-1]), float(params[-1])


def regression_error(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """n, mean squared error and its root, in one pass."""
    sq = F.pow(F.col(prediction) - F.col(label), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def named_model_sse(df: DataFrame, theta: dict[str, float], label: str,
                    intercept_name: str = "const") -> DataFrame:
    """n, the sum of squared errors of a model whose weights are matched to columns by name
    ('const' is the intercept; a column without a weight contributes 0), the label mean and the
    total sum of squares. A weight naming no column is an error."""
    unknown = [k for k in theta if k != intercept_name and k not in df.columns]
    if unknown:
        raise ValueError(f"model weights name no column: {unknown}")
    pred = F.lit(float(theta.get(intercept_name, 0.0)))
    for name, weight in theta.items():
        if name != intercept_name:
            pred = pred + F.col(name).cast("double") * F.lit(float(weight))
    y = F.col(label).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.pow(pred - y, 2)).alias("sse"),
                  F.avg(y).alias("label_mean"),
                  (F.var_pop(y) * F.count(F.lit(1))).alias("ss_tot"))


def linear_fit(df: DataFrame, features: list[str], label: str) -> tuple[float, list[float], float]:
    """Unpenalised least squares with an intercept, by ``pyspark.ml``'s normal-equation solver;
    returns (intercept, weights, training mean squared error)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(*features, F.col(label).cast("double").alias("_label")))
    model = LinearRegression(featuresCol="_features", labelCol="_label", solver="normal",
                             regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(data)
    return float(model.intercept), [float(v) for v in model.coefficients], float(
        model.summary.meanSquaredError)


def gram(df: DataFrame, features: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """(X1'X1, X1'y) for X1 = [1, features], summed on the executors."""
    d = len(df.select(features).first()[0])
    size = (d + 1) * (d + 1) + (d + 1)

    def partial(batches):
        import pandas as pd
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.vstack(pdf[features].to_numpy())])
            y = pdf[label].to_numpy(dtype=float)
            acc[:(d + 1) * (d + 1)] += (x.T @ x).ravel()
            acc[(d + 1) * (d + 1):] += x.T @ y
        yield pd.DataFrame({"i": np.arange(size, dtype=np.int64), "v": acc})

    sums = (df.select(features, label).mapInPandas(partial, "i long, v double")
            .groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect())
    v = np.array([r.v for r in sums])
    return v[:(d + 1) * (d + 1)].reshape(d + 1, d + 1), v[(d + 1) * (d + 1):]


def ridge_loo_cv(train: DataFrame, test: DataFrame, features: str, label: str,
                 alphas: Sequence[float] = (0.1, 1.0, 10.0)) -> DataFrame:
    """Ridge fits minimising sum (y - b - w.x)^2 + alpha |w|^2 (intercept unpenalised) for each
    alpha, with the exact leave-one-out mean squared error over the training rows,
    e_i / (1 - h_ii) from the hat matrix, and the mean squared error on the test rows.
    One row per alpha; ``chosen`` marks the least leave-one-out error (ties to smaller alpha).
    """
    g, b = gram(train, features, label)
    d1 = g.shape[0]
    fits = []
    for alpha in alphas:
        penalty = np.eye(d1) * float(alpha)
        penalty[0, 0] = 0.0
        inv = np.linalg.inv(g + penalty)
        fits.append((float(alpha), inv, inv @ b))

    def errors(batches):
        import pandas as pd
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.vstack(pdf[features].to_numpy())])
            y = pdf[label].to_numpy(dtype=float)
            is_train = pdf["_train"].to_numpy(dtype=bool)
            rows = []
            for alpha, inv, coef in fits:
                resid = y - x @ coef
                h = np.einsum("ij,jk,ik->i", x, inv, x)
                sq = np.where(is_train, resid / (1.0 - h), resid) ** 2
                for side in (True, False):
                    pick = is_train == side
                    rows.append((alpha, side, float(sq[pick].sum()), int(pick.sum())))
            # Partial sums per batch: the rows themselves never leave the task.
            yield pd.DataFrame(rows, columns=["alpha", "train", "sq", "n"])

    both = (train.select(features, label, F.lit(True).alias("_train"))
            .unionByName(test.select(features, label, F.lit(False).alias("_train"))))
    sums = (both.mapInPandas(errors, "alpha double, train boolean, sq double, n long")
            .groupBy("alpha", "train").agg(F.sum("sq").alias("sq"), F.sum("n").alias("n")))
    mse = sums.groupBy("alpha").agg(
        (F.sum(F.when(F.col("train"), F.col("sq"))) /
         F.sum(F.when(F.col("train"), F.col("n")))).alias("loo_mse"),
        (F.sum(F.when(~F.col("train"), F.col("sq"))) /
         F.sum(F.when(~F.col("train"), F.col("n")))).alias("test_mse"))
    best = Window.orderBy(F.asc("loo_mse"), F.asc("alpha"))
    return (mse.withColumn("chosen", F.row_number().over(best) == 1)
            .select("alpha", "loo_mse", "test_mse", "chosen"))
