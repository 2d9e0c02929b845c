"""Movie rating queries over ``ratings`` (user_id, movie_id, rating, rated_at), ``raters`` and
``movies``.

User 0 is the personal user: its rows are answers to a "rate these movies" prompt (0 meaning
not seen), not part of the rating data set. They join the training side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as ops
from quarry.operators.factors import fit_users, training_error
from quarry.session import scratch_path
from quarry.sources.files import read_table
from quarry.sources.sinks import sink_single_file

PERSONAL_USER = 0
# Model settings for movies: rank, iterations, regularisation.
MOVIE_ALS = (12, 10, 0.1)
# Settings for the large-rank fit scored on its own training data.
TRAINING_ERROR_ALS = (100, 10, 0.01)
ALS_SEED = 7


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def _public(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("user_id") != PERSONAL_USER)


def cohort_movie_ratings(spark: SparkSession, folder: str, lo: int = 18, hi: int = 24) -> DataFrame:
    """Mean rating per movie among raters aged lo..hi, with titles, best first; stored as one
    sorted file. Ratings are aggregated before titles are joined; the cohort is a semi-join."""
    raters = read_table(spark, folder, "raters")
    cohort = raters.where(F.col("age").between(lo, hi)).select("user_id")
    rated = _ratings(spark, folder).join((cohort), "user_id", "left_semi")
    means = rated.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                          F.count(F.lit(1)).alias("n"))
    titled = means.join((read_table(spark, folder, "movies")
                                          .select("movie_id", "title")), "movie_id")
    report = titled.select("movie_id", "title", "avg_rating", "n")
    return sink_single_file(report, scratch_path(spark, "cohort_movie_ratings"),
                            order=[F.desc("avg_rating"), F.asc("movie_id")])


def rating_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct users and movies, without the personal user's rows."""
    return _public(_ratings(spark, folder)).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_items"))


def rating_overview_approx(spark: SparkSession, folder: str, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Exact rows with HyperLogLog++ estimates of distinct users and movies (relative standard
    deviation ``rsd``). An estimate below ``exact_below`` is replaced by the exact count, which
    is cheap at that size, so small sets are never off."""
    public = _public(_ratings(spark, folder))
    est = public.agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.approx_count_distinct("user_id", rsd).alias("n_users"),
                     F.approx_count_distinct("movie_id", rsd).alias("n_items")).first()
    users, items = est["n_users"], est["n_items"]
    if users < exact_below:
        users = public.select("user_id").distinct().count()
    if items < exact_below:
        items = public.select("movie_id").distinct().count()
    return spark.createDataFrame([(est["n_ratings"], users, items)],
                                 "n_ratings bigint, n_users bigint, n_items bigint")


def rating_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Public rows split by the last digit of their time; personal ratings above 0 join the
    training side; fails when none remain."""
    ratings = _ratings(spark, folder)
    public = ops.split_by_last_digit(_public(ratings), "rated_at", 6)
    personal = ops.seen_ratings(ratings.where(F.col("user_id") == PERSONAL_USER))
    return public.unionByName(personal.withColumn("split", F.lit("training")))


def random_rating_split(spark: SparkSession, folder: str, seed: int = 42,
                        fraction: float = 0.5) -> DataFrame:
    """Public rows split at random by a hash of the seed and the row's four values."""
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    return ops.split_random(_public(_ratings(spark, folder)), cols, seed, fraction)


def _time_split_model(spark: SparkSession, folder: str):
    split = rating_time_split(spark, folder)
    training = split.where(F.col("split") == "training").drop("split")
    validation = split.where(F.col("split") == "validation").drop("split")
    rank, iters, reg = MOVIE_ALS
    model = ops.train_als(training, "user_id", "movie_id", "rating", rank, iters, reg, ALS_SEED)
    return model, split, training, validation


def movie_als_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the movie model trained on the time split."""
    model, _, training, validation = _time_split_model(spark, folder)
    return ops.held_out_error(model, training, validation)


def _candidates(spark: SparkSession, folder: str, training: DataFrame) -> DataFrame:
    movies = read_table(spark, folder, "movies").select("movie_id", "title")
    return movies.join(training.select("movie_id").distinct(), "movie_id", "left_semi")


def recommend_unseen_movies(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The personal user's k best movies among those not rated above 0 and seen in training."""
    model, _, training, _ = _time_split_model(spark, folder)
    ratings = _ratings(spark, folder)
    rated = ratings.where((F.col("user_id") == PERSONAL_USER) & (F.col("rating") > 0))
    candidates = _candidates(spark, folder, training).join(
        rated.select("movie_id"), "movie_id", "left_anti")
    top = ops.recommend_for_user(model, PERSONAL_USER, candidates.select("movie_id"),
                                 "user_id", "movie_id", k)
    titles = candidates.select("movie_id", "title")
    return (top.join(titles, "movie_id")
            .select("rank", F.col("movie_id").cast("bigint"), "title", "score")
            .orderBy("rank"))


def recommend_all_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best unrated candidate movies for every user in training."""
    model, split, training, _ = _time_split_model(spark, folder)
    candidates = _candidates(spark, folder, training).select("movie_id")
    recs = ops.recommend_unrated_for_all(model, split, candidates, "user_id", "movie_id", k)
    return recs.select(F.col("user_id").cast("bigint"), "rank",
                       F.col("movie_id").cast("bigint"), "score")


def als_training_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of a large-rank model on the public ratings it was trained on."""
    public = _public(_ratings(spark, folder))
    rank, iters, reg = TRAINING_ERROR_ALS
    return training_error(fit_users(public, "user_id", "movie_id", "rating", rank, iters, reg, ALS_SEED))


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every movie, the k movies rated most alike by the same users."""
    alike = ops.similar_items(ops.latest_ratings(_public(_ratings(spark, folder))), k)
    titles = read_table(spark, folder, "movies").select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return alike.join(titles, "similar_id", "left").select(
        "movie_id", "rank", "similar_id", "similar_title", "similarity", "n_users")


COHORT_MOVIE_RATINGS_SQL = """
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.user_id IN (SELECT user_id FROM raters WHERE age BETWEEN 18 AND 24)
GROUP BY r.movie_id, m.title
ORDER BY avg_rating DESC
"""

RATING_OVERVIEW_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_items
FROM ratings WHERE user_id <> 0
"""

RATING_TIME_SPLIT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rated_at % 10 < 6 THEN 'training' ELSE 'validation' END AS split
FROM ratings WHERE user_id <> 0
UNION ALL
SELECT user_id, movie_id, rating, rated_at, 'training' FROM ratings WHERE user_id = 0 AND rating > 0
"""

SIMILAR_MOVIES_SQL = """
WITH counted AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS r FROM ratings
  WHERE user_id <> 0 AND rating > 0 GROUP BY user_id, movie_id),
  norms AS (SELECT movie_id, sqrt(sum(r * r)) AS norm FROM counted GROUP BY movie_id),
  pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.r * b.r) AS dot, count(*) AS n_users
            FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
  scored AS (SELECT p.movie_id, similar_id, round(dot / (n.norm * s.norm), 6) AS similarity, n_users
             FROM pairs p JOIN norms n ON n.movie_id = p.movie_id JOIN norms s ON s.movie_id = similar_id)
SELECT s.movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, m.title AS similar_title, similarity, n_users
FROM scored s LEFT JOIN movies m ON m.movie_id = similar_id
WINDOW w AS (PARTITION BY s.movie_id ORDER BY similarity DESC, similar_id) QUALIFY rank <= 10
"""
