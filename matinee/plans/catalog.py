"""Jobs that transform the movie catalogue and its links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators import catalog, descriptions
from matinee.operators.ratings import deduplicate_events, entries
from matinee.sources.collections import Source, read_collection, read_links


def external_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the link table's external ids as stored, including nulls, blanks and duplicates."""
    return catalog.normalise_links(read_links(spark, source)).select("tmdb_id")


def valid_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the links whose external id is neither null nor empty."""
    return catalog.non_empty_links(read_links(spark, source))


def link_movies(spark: SparkSession, source: Source) -> DataFrame:
    """Join the catalogue to its non-empty external ids, one row per link."""
    return catalog.linked_movies(
        read_collection(spark, source, "movies"), read_links(spark, source)
    )


def flatten_description(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the seven description fields of each enriched movie into top-level columns."""
    return descriptions.flatten(read_collection(spark, source, "movies_full"))


def explode_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each movie's genres into one row per token, without trimming or deduplicating."""
    return catalog.explode_genre_tokens(read_collection(spark, source, "movies"))


def find_movie(spark: SparkSession, source: Source, *, movie_id: int) -> DataFrame:
    """Return the title and genres of one movie, or an empty DataFrame if it is not in the catalogue."""
    return catalog.select_catalogue(read_collection(spark, source, "movies")).where(
        col("movie_id") == movie_id
    )


def movie_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate rating events and inner join them to the catalogue to add title and genres."""
    events = deduplicate_events(
        read_collection(spark, source, "rating_events"), "user_id", "movie_id", "rating"
    )
    return catalog.with_titles(
        events, read_collection(spark, source, "movies"), "inner"
    )


def attach_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Add title and genres to every entry in the users' movie lists; both are null for unknown movies."""
    user_entries = entries(read_collection(spark, source, "users"))
    return catalog.with_titles(
        user_entries, read_collection(spark, source, "movies"), costly=False
    )


def parse_release_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each enriched movie's release date and compare it with the year in the title."""
    return descriptions.release_dates(read_collection(spark, source, "movies_full"))
