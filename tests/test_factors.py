"""Large-rank factorisation: against the same method on one dense table."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import factors


@pytest.mark.parametrize("block_ratings", [10_000_000, 60])
def test_blocks_give_what_a_plain_factorisation_gives(spark, block_ratings):
    draw = np.random.default_rng(4)
    times = (draw.random((40, 25)) < 0.3) * draw.integers(1, 3, (40, 25))  # some ratings come twice
    times[0], times[:, 0] = 1, 1
    table = draw.integers(1, 6, (40, 25))
    rows = [(u + 10**12, i, float(table[u, i])) for u in range(40) for i in range(25) for _ in range(times[u, i])]

    def solved(known, weight, rating):
        return np.stack([np.linalg.solve((known.T * w) @ known + 0.05 * w.sum() * np.eye(3), (w * r) @ known)
                         for w, r in zip(weight, rating)])

    users = np.stack([np.random.default_rng((9, u)).standard_normal(3) for u in range(40)])
    users /= np.linalg.norm(users, axis=1, keepdims=True)
    for _ in range(5):
        items = solved(users, times.T, table.T)
        users = solved(items, times, table)
    error = (times * (users @ items.T - table) ** 2).sum(axis=1)

    fitted = factors.fit_users(spark.createDataFrame(rows, "user long, item int, rating double"), "user", "item", "rating",
                               3, 5, 0.05, seed=9, block_ratings=block_ratings)
    got = sorted(fitted.collect())
    assert [(r.user, r.n) for r in got] == [(u + 10**12, times[u].sum()) for u in range(40)]
    assert np.allclose([r.features for r in got], users, atol=1e-3)
    assert np.allclose([r.squared_error for r in got], error, rtol=1e-3, atol=1e-3)
    total = factors.training_error(fitted).first()
    assert total.n == len(rows) and abs(total.mse - error.sum() / len(rows)) < 1e-4


def test_a_rating_without_a_value_is_refused(spark):
    with pytest.raises(ValueError):
        factors.fit_users(spark.createDataFrame([(1, 1, None)], "user int, item int, rating double"), "user", "item", "rating", 2, 1, 0.1)
