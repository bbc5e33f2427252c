"""Reports on user preferences and rating traffic that do not require a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee import defaults
from matinee.operators import tastes, traffic
from matinee.operators.ratings import normalize_event_columns, compute_mean_ratings
from matinee.sources.collections import Source, read_collection


def top_rated_per_genre(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Return the popular movies with the highest mean rating in each genre."""
    rating_stats = compute_mean_ratings(
        read_collection(spark, source, "users"), threshold
    )
    return tastes.rank_movies_per_genre(
        rating_stats, read_collection(spark, source, "movies"), length
    )


def genre_ratings_by_demographic(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each genre's ratings overall and by gender, age and occupation."""
    users = read_collection(spark, source, "users")
    movies = read_collection(spark, source, "movies")
    return tastes.aggregate_genre_ratings_by_segment(users, movies)


def user_genre_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Build each user's preference profile from their rating count and mean rating per genre."""
    return tastes.build_genre_profiles(
        read_collection(spark, source, "users"),
        read_collection(spark, source, "movies"),
    )


def ratings_vs_external_votes(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = defaults.POPULARITY_THRESHOLD,
) -> DataFrame:
    """Compare popular movies' mean ratings with the description service's vote averages, per genre."""
    rating_stats = compute_mean_ratings(
        read_collection(spark, source, "users"), threshold
    )
    return tastes.compare_with_external_votes(
        rating_stats, read_collection(spark, source, "movies_full")
    )


def approx_distinct_raters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct raters per genre and UTC month. Rows with a null month cover all events."""
    events = read_collection(spark, source, "rating_events")
    movies = read_collection(spark, source, "movies")
    return traffic.estimate_distinct_raters(events, movies)


def approx_activity_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentages: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of entries per user, entries per movie and arrival delay.

    Use these to tune the popularity threshold and the allowed lateness for rating events.
    """
    users = read_collection(spark, source, "users")
    events = read_collection(spark, source, "rating_events")
    return traffic.estimate_quantiles(
        traffic.compute_activity_metrics(users, events), percentages
    )


def approx_heavy_movies(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: movies that account for at least ``share`` of rating events, including duplicates."""
    return traffic.find_heavy_hitters(
        normalize_event_columns(read_collection(spark, source, "rating_events")),
        "movie_id",
        share,
    )
