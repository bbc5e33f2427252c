"""Data quality checks on the source collections for issues that break training, title lookups and enrichment."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    row_number,
    when,
)

from matinee.functions.text import parse_external_id
from matinee.operators.catalog import non_empty_links, normalise_links
from matinee.operators.joins import join_dimension
from matinee.operators.ratings import entries, entry_count

MIN_RATING = 1
MAX_RATING = 5


def _failed_checks(df: DataFrame, **checks: Column) -> DataFrame:
    failed_names = array(*(when(condition, name) for name, condition in checks.items()))
    invalid_rows = df.where(reduce(Column.__or__, checks.values()))
    return invalid_rows.withColumn("check_name", explode(array_compact(failed_names)))


def find_violations(users: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per failed check and record (a user, rating entry, link or movie)."""
    known_movies = movies.select(col("_id").alias("movie_id"), lit(True).alias("known"))
    movie_id = col("movie_id")
    rating = col("rating")
    is_unknown = isnull("known")

    # Filter first so that only the few lists containing duplicates are shuffled to locate those entries.
    users_with_duplicates = users.where(
        array_size(array_distinct("movies.movieid")) < array_size("movies")
    )
    occurrence = row_number().over(
        Window.partitionBy("user_id", "movie_id").orderBy("position")
    )
    link_counts = (
        non_empty_links(links)
        .groupBy("movie_id")
        .agg(count_distinct("tmdb_id").alias("n_links"))
    )

    violation_dfs = [
        _failed_checks(
            users.selectExpr("_id AS user_id", "movies"),
            no_ratings=entry_count("movies") == 0,
        ),
        _failed_checks(
            join_dimension(entries(users), known_movies, "movie_id", "left"),
            null_field=movie_id.isNull() | rating.isNull(),
            off_scale=~rating.between(MIN_RATING, MAX_RATING),
            unknown_movie=movie_id.isNotNull() & is_unknown,
        ),
        _failed_checks(
            entries(users_with_duplicates)
            .dropna(subset="movie_id")
            .withColumn("occurrence", occurrence),
            repeated_movie=col("occurrence") > 1,
        ),
        _failed_checks(
            join_dimension(normalise_links(links), known_movies, "movie_id", "left"),
            orphan_link=is_unknown,
            bad_external_id=(col("tmdb_id") != "")
            & parse_external_id("tmdb_id").isNull(),
        ),
        _failed_checks(
            known_movies.join(link_counts, "movie_id", "left"),
            no_link=isnull("n_links"),
            several_links=col("n_links") > 1,
        ),
    ]
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
    )
    return violations.select(
        "check_name", "user_id", "position", "movie_id", "rating", "tmdb_id"
    )


def summarise_violations(
    violations: DataFrame, users: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the checked and failed records per check, given the output of `find_violations`."""
    check_groups = [
        (users, count("*"), ["no_ratings"]),
        (
            users,
            F.sum(entry_count("movies")),
            ["null_field", "off_scale", "unknown_movie", "repeated_movie"],
        ),
        (links, count("*"), ["orphan_link", "bad_external_id"]),
        (movies, count("*"), ["no_link", "several_links"]),
    ]
    checked_counts = (
        df.agg(count_expr.alias("n_checked")).select(
            explode(lit(check_names)).alias("check_name"), "n_checked"
        )
        for df, count_expr, check_names in check_groups
    )
    failed_counts = violations.groupBy("check_name").agg(count("*").alias("n_failed"))
    return (
        reduce(DataFrame.union, checked_counts)
        .join(failed_counts, "check_name", "left")
        .fillna(0)
    )
