"""The movie catalogue, its genres and its links to the description service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode

from matinee.functions.text import distinct_genres, genre_tokens
from matinee.operators.joins import join_dimension


def select_catalogue(movies: DataFrame) -> DataFrame:
    """Select ``movie_id``, ``title`` and ``genres`` from each movie document."""
    return movies.select(col("_id").alias("movie_id"), "title", "genres")


def with_titles(
    df: DataFrame, movies: DataFrame, how: str = "left", *, costly: bool = True
) -> DataFrame:
    """Add ``title`` and ``genres`` via `join_dimension`. Unknown movies get nulls, or are dropped by an inner join."""
    joined = join_dimension(
        df, select_catalogue(movies), "movie_id", how, costly=costly
    )
    return joined.select(*df.columns, "title", "genres")


def explode_genre_tokens(movies: DataFrame) -> DataFrame:
    """Return one row per raw genre token, with its 1-based ``position``."""
    tokens = select_catalogue(movies).select(
        "*", posexplode(genre_tokens("genres")).alias("offset", "genre")
    )
    return tokens.select(
        "movie_id", (col("offset") + 1).alias("position"), "genre", "title"
    )


def genre_lists(movies: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with an array of its distinct genres as ``genre``."""
    return select_catalogue(movies).select(
        "movie_id", distinct_genres("genres").alias("genre")
    )


def explode_by_genre(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one per distinct ``genre`` of its movie, dropping rows with no genre."""
    return join_dimension(df, genre_lists(movies), "movie_id").withColumn(
        "genre", explode("genre")
    )


def normalise_links(links: DataFrame) -> DataFrame:
    """Select each link's ``movie_id`` and ``tmdb_id``, the latter as a string even if stored as an integer."""
    return links.select(
        col("movieid").cast("bigint").alias("movie_id"),
        col("tmdbid").cast("string").alias("tmdb_id"),
    )


def non_empty_links(links: DataFrame) -> DataFrame:
    """Return the rows of `normalise_links` whose external id is neither null nor empty."""
    return normalise_links(links).where(col("tmdb_id") != "")


def linked_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``movie_id``, ``title``, ``genres`` and ``tmdb_id`` for each non-empty link of a known movie."""
    linked = join_dimension(
        non_empty_links(links), select_catalogue(movies), "movie_id"
    )
    return linked.select("movie_id", "title", "genres", "tmdb_id")
