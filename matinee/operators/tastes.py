"""Genre rating statistics per user, per demographic segment, and compared with external votes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from matinee.functions.text import distinct_genres
from matinee.functions.vectors import is_finite
from matinee.operators.catalog import select_catalogue, genre_lists
from matinee.operators.descriptions import flatten
from matinee.operators.joins import lookup_long_tail, partitions_to_unnest
from matinee.operators.ranking import top_per_group
from matinee.operators.ratings import (
    repartition_users,
    extract_movie_ids,
    extract_ratings,
)
from matinee.operators.segments import DEMOGRAPHICS, SEGMENT_COLUMNS, explode_segments

# A map task that only forwards ratings can handle the input of this many aggregation tasks.
_PARTITIONS_PER_MAP_TASK = 4


def _aggregate_user_genres(
    users: DataFrame, movies: DataFrame, *extra_cols: str
) -> DataFrame:
    """Aggregate ratings per user and genre, repartitioning by user first to limit each task's aggregation state.

    A map task buffers all its output when shuffling to many partitions. The documents are therefore repartitioned
    while still nested, and every stage that shuffles exploded ratings scales its task count with the input size.
    """
    n_partitions = partitions_to_unnest(users)
    n_mappers = max(
        users.sparkSession.sparkContext.defaultParallelism,
        n_partitions // _PARTITIONS_PER_MAP_TASK,
    )
    ratings = extract_ratings(
        repartition_users(users, n_mappers, *extra_cols), *extra_cols
    ).drop("position")
    ratings = lookup_long_tail(
        ratings,
        genre_lists(movies),
        "movie_id",
        "inner",
        extract_movie_ids(users),
        partitions=n_mappers,
    )
    ratings = ratings.repartition(n_partitions, "user_id").withColumn(
        "genre", explode("genre")
    )
    aggregates = [count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")]
    return ratings.groupBy("user_id", "genre", *extra_cols).agg(*aggregates)


def build_genre_profiles(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating, share of the user's ratings and rank for each user and genre."""
    totals = _aggregate_user_genres(users, movies).withColumn(
        "mean_rating", col("rating_sum") / col("n_ratings")
    )
    user_window = Window.partitionBy("user_id")
    share = col("n_ratings") / F.sum("n_ratings").over(user_window)
    rank = row_number().over(
        user_window.orderBy(desc("n_ratings"), desc("mean_rating"), "genre")
    )
    return totals.select(
        "user_id",
        "genre",
        "n_ratings",
        "mean_rating",
        share.alias("share"),
        rank.alias("rank"),
    )


def aggregate_genre_ratings_by_segment(
    users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per genre and segment.

    Ratings are pre-aggregated to one row per user and genre, so no distinct count is needed.
    """
    totals = explode_segments(
        _aggregate_user_genres(users, movies, *DEMOGRAPHICS), overall=True
    )
    return totals.groupBy("genre", *SEGMENT_COLUMNS).agg(
        F.sum("n_ratings").alias("n_ratings"),
        count("*").alias("n_users"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
    )


def rank_movies_per_genre(
    movie_stats: DataFrame, movies: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` movies in ``movie_stats`` per genre by ``mean_rating``."""
    rated_movies = movie_stats.join(select_catalogue(movies), "movie_id")
    rated_movies = rated_movies.withColumn("genre", explode(distinct_genres("genres")))
    top_movies = top_per_group(
        rated_movies, ["genre"], [desc("mean_rating"), "movie_id"], length
    )
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "mean_rating"
    )


def _correlation(left: str, right: str) -> Column:
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        has_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def compare_with_external_votes(
    movie_stats: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Compare movies' mean ratings with their external vote averages per genre, including the correlation."""
    external_votes = flatten(enriched).where(
        (col("vote_count") > 0) & is_finite(col("vote_average"))
    )
    joined = movie_stats.join(external_votes, "movie_id")
    joined = joined.withColumn("genre", explode(distinct_genres("genres")))
    return joined.groupBy("genre").agg(
        count("*").alias("n_movies"),
        avg("mean_rating").alias("mean_rating"),
        avg("vote_average").alias("mean_vote"),
        _correlation("mean_rating", "vote_average").alias("correlation"),
    )
