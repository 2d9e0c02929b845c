"""Rating queries: SQL statements where results are exact, laws where they come from a model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.plans import ratings as plan

QUERIES = [
    ("cohort_movie_ratings", plan.COHORT_MOVIE_RATINGS_SQL),
    ("rating_overview", plan.RATING_OVERVIEW_SQL),
    ("rating_time_split", plan.RATING_TIME_SPLIT_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(plan, name)(spark, folder), folder, sql)


def test_cohort_report_sorted(spark, odd):
    rows = plan.cohort_movie_ratings(spark, odd).collect()
    avgs = [r.avg_rating for r in rows]
    assert avgs == sorted(avgs, reverse=True)


def test_approx_overview_close_and_exact_when_small(spark, odd):
    exact = plan.rating_overview(spark, odd).first()
    approx = plan.rating_overview_approx(spark, odd).first()
    assert approx.n_ratings == exact.n_ratings
    for a, e in ((approx.n_users, exact.n_users), (approx.n_items, exact.n_items)):
        assert abs(a - e) <= 0.05 * e
        if e < 100:
            assert a == e


def test_random_split_repeatable_disjoint_and_balanced(spark, medium):
    a = plan.random_rating_split(spark, medium, seed=3)
    b = plan.random_rating_split(spark, medium, seed=3)
    ka = sorted(map(tuple, a.collect()))
    assert ka == sorted(map(tuple, b.collect()))
    n = len(ka)
    share = sum(1 for r in ka if r[4] == "training") / n
    assert abs(share - 0.5) < 0.01
    sides = {}
    for r in ka:
        assert sides.setdefault(r[:4], r[4]) == r[4]


def test_movie_model_beats_mean(spark, medium):
    r = plan.movie_als_validation(spark, medium).first()
    split = plan.rating_time_split(spark, medium)
    assert r.n_train == split.where("split = 'training'").count()
    assert r.n_valid == split.where("split = 'validation'").count()
    train = split.where("split = 'training'")
    mean = train.agg(F.avg("rating")).first()[0]
    scorable = (split.where("split = 'validation'")
                .join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    baseline = scorable.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert r.n_scored == scorable.count() > 0
    assert r.rmse < baseline


def test_unseen_recommendations_laws(spark, small):
    rows = plan.recommend_unseen_movies(spark, small).collect()
    rated = {r.movie_id for r in spark.read.parquet(f"{small}/ratings.parquet")
             .where("user_id = 0 and rating > 0").collect()}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len({r.movie_id for r in rows}) == len(rows)
    assert not rated & {r.movie_id for r in rows}
    scores = [r.score for r in rows]
    assert all(math.isfinite(s) for s in scores) and scores == sorted(scores, reverse=True)


def test_all_user_recommendations_laws(spark, small):
    recs = plan.recommend_all_users(spark, small)
    rows = recs.collect()
    kept = plan.rating_time_split(spark, small)
    rated = {(r.user_id, r.movie_id) for r in kept.collect()}
    assert not rated & {(r.user_id, r.movie_id) for r in rows}
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for recs_u in by_user.values():
        recs_u.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs_u] == list(range(1, len(recs_u) + 1))
        s = [r.score for r in recs_u]
        assert s == sorted(s, reverse=True)
    users = {r.user_id for r in kept.where("split = 'training'").collect()}
    assert set(by_user) <= users and len(by_user) > 0


def test_training_error_below_variance(spark, small):
    r = plan.als_training_error(spark, small).first()
    public = spark.read.parquet(f"{small}/ratings.parquet").where("user_id <> 0")
    var = public.agg(F.var_pop("rating")).first()[0]
    assert r.n == public.count() and r.mse < var
