"""Jobs that unnest, count and split the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from matinee import defaults
from matinee.functions.folds import random_fold, tuning_fold
from matinee.operators import ratings
from matinee.operators.catalog import with_titles
from matinee.operators.ranking import number_rows
from matinee.reporting import log_metrics
from matinee.sources.collections import Source, read_as_stored, read_collection


def unnest_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each user's ratings into one row per entry with its position, including incomplete entries."""
    return ratings.entries(read_collection(spark, source, "users"))


def rating_triples(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Build (user, movie, rating) training triples from ratings of any numeric type.

    Entries missing a movie or rating are dropped and their count is logged; with ``strict`` they raise an error.
    """
    users = read_as_stored(spark, source, "users")
    log_metrics("rating entries", **ratings.count_invalid_entries(users))
    return ratings.build_training_triples(users, strict=strict)


def user_ratings(
    spark: SparkSession, source: Source, *, audience: ratings.Audience = None
) -> DataFrame:
    """Return the raw rating entries for one user or a table of users, defaulting to those in ``user_requests``."""
    if audience is None:
        audience = ratings.get_requested_users(
            read_collection(spark, source, "user_requests")
        )
    return ratings.entries(
        ratings.filter_by_audience(
            read_collection(spark, source, "users"), audience, "_id"
        )
    )


def ratings_per_movie(spark: SparkSession, source: Source) -> DataFrame:
    """Return each movie's entry, user and rating counts, and its mean, minimum and maximum rating."""
    return ratings.summarize_movie_ratings(read_collection(spark, source, "users"))


def popular_movies(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = defaults.POPULARITY_THRESHOLD,
) -> DataFrame:
    """Rank the movies with more than ``threshold`` entries. Only these are recommendation candidates."""
    counts = ratings.get_popular_movies(
        read_collection(spark, source, "users"), threshold
    )
    ranked, _ = number_rows(
        counts.withColumnRenamed("n_entries", "n"), [desc("n"), "movie_id"], "rank"
    )
    ranked = ranked.withColumn("rank", col("rank").cast("int"))
    return with_titles(ranked, read_collection(spark, source, "movies"), costly=False)


def user_preferences(
    spark: SparkSession,
    source: Source,
    *,
    audience: ratings.Audience = None,
    length: int = defaults.PREFERENCE_LENGTH,
    highest_first: bool = False,
) -> DataFrame:
    """Return the lowest-rated (default) or highest-rated movies for one user, a table of users or all users."""
    users = ratings.filter_by_audience(
        read_collection(spark, source, "users"), audience, "_id"
    )
    preferences = ratings.rank_user_preferences(
        users, length, highest_first=highest_first
    )
    return with_titles(
        preferences, read_collection(spark, source, "movies"), costly=False
    )


def train_test_split(
    spark: SparkSession,
    source: Source,
    *,
    weights: tuple[float, float] = defaults.SPLIT_WEIGHTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Randomly assign each rating to the train or test fold. A given seed yields the same folds on recomputation."""
    ratings_df = ratings.extract_ratings(read_collection(spark, source, "users"))
    return ratings_df.withColumn(
        "fold", random_fold(["user_id", "position"], weights, seed)
    )


def stable_tuning_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each rating a deterministic train, validation or test fold based only on its user and movie ids."""
    ratings_df = ratings.with_bucket(
        ratings.extract_ratings(read_collection(spark, source, "users")).drop(
            "position"
        )
    )
    return ratings_df.withColumn("fold", tuning_fold(col("bucket")))
