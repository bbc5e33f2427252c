"""Flattened views of the rating lists nested in user documents, and of the rating event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    assert_true,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from matinee import defaults
from matinee.functions.folds import rating_bucket

# A single user id, a DataFrame with a ``user_id`` column, or None for all users.
Audience = int | DataFrame | None


def get_requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in ``requests``."""
    return requests.select(col("userid").alias("user_id")).dropna().distinct()


def filter_by_audience(
    df: DataFrame, audience: Audience, key: str = "user_id"
) -> DataFrame:
    """Filter to the users in ``audience``. A single id becomes a predicate that is pushed down to the scan."""
    if audience is None:
        return df
    if isinstance(audience, DataFrame):
        return df.join(
            audience.select(col("user_id").alias(key)).distinct(), key, "left_semi"
        )
    return df.where(col(key) == audience)


def select_user_ids(users: DataFrame) -> DataFrame:
    """Select the ``user_id`` of each user document."""
    return users.select(col("_id").alias("user_id"))


def entry_count(entries_col: Column | str) -> Column:
    """Return the length of a rating list, or 0 if it is null."""
    return coalesce(array_size(entries_col), lit(0)).cast("bigint")


def repartition_users(
    users: DataFrame, n_partitions: int, *extra_cols: str
) -> DataFrame:
    """Repartition user documents by id. Rating lists are split into two primitive arrays to reduce shuffle size."""
    unzipped = users.select(
        "_id", *extra_cols, "movies.movieid", "movies.rating"
    ).repartition(n_partitions, "_id")
    return unzipped.select(
        "_id", *extra_cols, arrays_zip("movieid", "rating").alias("movies")
    )


def entries(users: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per entry, including nulls: ``user_id``, 1-based ``position``, ``movie_id``, ``rating``."""
    exploded = users.select(
        "_id", *extra_cols, posexplode("movies").alias("offset", "entry")
    )
    return exploded.select(
        col("_id").alias("user_id"),
        (col("offset") + 1).alias("position"),
        col("entry.movieid").alias("movie_id"),
        col("entry.rating").alias("rating"),
        *extra_cols,
    )


def extract_ratings(users: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the `entries` that have both a movie id and a rating. Duplicates and out-of-range ratings are kept."""
    return entries(users, *extra_cols).dropna(subset=["movie_id", "rating"])


def build_training_triples(users: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return ``user_id``, ``movie_id`` and a double ``rating``. Incomplete entries are dropped, or fail if ``strict``."""
    is_valid = col("movie_id").isNotNull() & col("rating").isNotNull()
    if strict:
        # Apply the assertion as a filter so that column pruning cannot remove it.
        error_message = format_string(
            "entry %s of user %s has no movie or no rating", "position", "user_id"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    id_cols = (col(name).cast("bigint") for name in ("user_id", "movie_id"))
    return entries(users).where(is_valid).select(*id_cols, col("rating").cast("double"))


def count_invalid_entries(users: DataFrame) -> dict[str, int]:
    """Count all rating entries and those that `build_training_triples` drops."""
    is_invalid = col("movie_id").isNull() | col("rating").isNull()
    counts = entries(users).agg(
        count("*").alias("n_entries"), count_if(is_invalid).alias("n_dropped")
    )
    return counts.first().asDict()


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a deterministic ``bucket`` from 0 to 99, derived from the user id and movie id."""
    return df.withColumn("bucket", rating_bucket(col("user_id"), col("movie_id")))


def extract_movie_ids(users: DataFrame) -> DataFrame:
    """Return every entry's non-null ``movie_id``. Unlike `entries`, this reads no other fields."""
    return users.select(explode("movies.movieid").alias("movie_id")).dropna()


def count_entries_per_movie(users: DataFrame) -> DataFrame:
    """Return ``n_entries`` for each movie that appears in any rating list."""
    return (
        extract_movie_ids(users).groupBy("movie_id").agg(count("*").alias("n_entries"))
    )


def get_popular_movies(
    users: DataFrame, threshold: int = defaults.POPULARITY_THRESHOLD
) -> DataFrame:
    """Filter `count_entries_per_movie` to movies with strictly more than ``threshold`` entries."""
    return count_entries_per_movie(users).where(col("n_entries") > threshold)


def compute_mean_ratings(users: DataFrame, threshold: int = 0) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` for each rated movie with more than ``threshold`` entries."""
    movie_stats = (
        entries(users)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_entries"),
            count("rating").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
        )
    )
    return movie_stats.where(col("n_entries") > threshold).drop("n_entries").dropna()


def summarize_movie_ratings(users: DataFrame) -> DataFrame:
    """Compute counts and rating statistics per movie; entries without a movie are grouped under a null id.

    Each user's list is in a single row, so distinct users are counted by deduplicating within the array. Both
    sides of the union are then partially aggregated before a single shuffle, which a distinct count would prevent.
    """
    all_entries = entries(users).select(
        "movie_id", "rating", lit(True).alias("is_entry")
    )
    distinct_per_user = users.select(
        explode(array_distinct("movies.movieid")), lit(None), lit(False)
    )
    return (
        all_entries.union(distinct_per_user)
        .groupBy("movie_id")
        .agg(
            count_if("is_entry").alias("n"),
            count_if(~col("is_entry")).alias("n_users"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def rank_user_preferences(
    users: DataFrame, length: int, *, highest_first: bool = False
) -> DataFrame:
    """Return each user's first ``length`` entries by rating, then movie id. Sorts within the row to avoid a shuffle.

    Null ratings sort first in ascending order and last in descending order.
    """

    def to_sort_key(entry: Column) -> Column:
        rating = entry["rating"]
        order = (rating.isNull(), -rating.cast("double")) if highest_first else ()
        return struct(
            *order, rating.alias("rating"), entry["movieid"].alias("movie_id")
        )

    entries_with_id = F.filter("movies", lambda entry: entry["movieid"].isNotNull())
    top_entries = F.slice(
        sort_array(transform(entries_with_id, to_sort_key)), 1, length
    )
    ranked = users.select(
        col("_id").alias("user_id"), posexplode(top_entries).alias("offset", "entry")
    )
    return ranked.select(
        "user_id", (col("offset") + 1).alias("rank"), "entry.movie_id", "entry.rating"
    )


def normalize_event_columns(events: DataFrame) -> DataFrame:
    """Rename the rating feed's id columns to the standard ``user_id`` and ``movie_id``."""
    return events.withColumnsRenamed({"userid": "user_id", "movieid": "movie_id"})


def is_complete_event() -> Column:
    """Return a predicate for rating events with a non-null user id, movie id and rating."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` once per event. Duplicates are exact copies, so any one can be kept."""
    return normalize_event_columns(events).select("event_id", *columns).distinct()
