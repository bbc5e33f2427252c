"""Jobs that profile the collections and run data quality checks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import audit, profiling
from matinee.operators.catalog import explode_genre_tokens
from matinee.operators.descriptions import flatten
from matinee.operators.ratings import entries
from matinee.operators.scripts import run_script, run_sql
from matinee.reporting import log_preview, log_schema
from matinee.sources.collections import Source, read_collection, read_links
from matinee.sources.scratch import resolve_output_folder
from matinee.sources.tables import deliver

# Enriched movie fields included in the completeness report.
COMPLETENESS_FIELDS = (
    "genres",
    "overview",
    "adult",
    "original_language",
    "release_date",
    "vote_count",
    "vote_average",
)
_NON_NULL_COUNT_EXPRS = ", ".join(
    f"count({name}) AS n_{name}" for name in COMPLETENESS_FIELDS
)
COMPLETENESS_QUERY = f"SELECT count(*) AS n_movies, {_NON_NULL_COUNT_EXPRS} FROM movies"

# Count movies and users separately: two distinct counts in one aggregate would triple the rows shuffled.
# To reduce skew in the rating-level join, salt the join keys of the 100 most-rated movies across 256 buckets each.
# Only the movies (the hash join's build side) are held in memory; ratings are streamed without a sort. Then
# repartition by user so that each (user, language) pair is tracked by one task instead of nearly all of them.
RATINGS_BY_LANGUAGE_QUERY = """
WITH ratings AS (
    SELECT _id AS user_id, movieid, rating FROM users LATERAL VIEW inline(movies) entry
    WHERE movieid IS NOT NULL AND rating IS NOT NULL),
languages AS (
    SELECT _id AS movieid, description.original_language FROM movies_full),
per_movie AS (
    SELECT movieid, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY movieid),
volumes AS (
    SELECT original_language, sum(n) AS n_ratings, count(*) AS n_movies, sum(total) / sum(n) AS mean_rating
    FROM per_movie JOIN languages USING (movieid) GROUP BY original_language),
hits AS (
    SELECT movieid, 256 AS salts FROM per_movie ORDER BY n DESC, movieid LIMIT 100),
salted_ratings AS (
    SELECT /*+ BROADCAST(hits) */ user_id, movieid, pmod(hash(user_id), coalesce(salts, 1)) AS salt
    FROM ratings LEFT JOIN hits USING (movieid)),
salted_languages AS (
    SELECT /*+ BROADCAST(hits) */ movieid, original_language, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
    FROM languages LEFT JOIN hits USING (movieid)),
heard AS (
    SELECT /*+ SHUFFLE_HASH(salted_languages), REPARTITION(user_id) */ user_id, original_language
    FROM salted_ratings JOIN salted_languages USING (movieid, salt)),
audiences AS (
    SELECT original_language AS language, count(DISTINCT user_id) AS n_users FROM heard GROUP BY original_language)
SELECT original_language, n_ratings, n_movies, n_users, mean_rating
FROM volumes JOIN audiences ON original_language <=> language
"""

RECONCILIATION_SCRIPT = (
    """
    CREATE TEMPORARY VIEW catalogue_links AS
    SELECT DISTINCT movieid AS _id, tmdbid FROM movies_id WHERE tmdbid <> '' AND movieid IN (SELECT _id FROM movies)
    """,
    "DESCRIBE movies_full",
    "EXPLAIN SELECT count(*) FROM catalogue_links",
    """
    WITH compared AS (
        SELECT _id, listed._id IS NOT NULL AS is_listed, stored._id IS NOT NULL AS is_stored, stored.tmdbid,
               listed.title IS DISTINCT FROM stored.title AS other_title,
               listed.genres IS DISTINCT FROM stored.genres AS other_genres
        FROM movies listed FULL JOIN movies_full stored USING (_id)),
    flagged AS (
        SELECT _id AS movie_id, is_listed, is_stored, coalesce(n_links, 0) AS n_links,
               if(is_listed AND is_stored, other_title, NULL) AS title_changed,
               if(is_listed AND is_stored, other_genres, NULL) AS genres_changed,
               if(is_listed AND is_stored, still_linked IS NULL, NULL) AS link_changed
        FROM compared
        LEFT JOIN (SELECT _id, count(*) AS n_links FROM catalogue_links GROUP BY _id) USING (_id)
        LEFT JOIN (SELECT *, true AS still_linked FROM catalogue_links) USING (_id, tmdbid))
    SELECT movie_id,
           CASE WHEN NOT is_listed THEN 'withdrawn' WHEN n_links = 0 THEN 'unlinked'
                WHEN NOT is_stored THEN 'not_stored'
                WHEN title_changed OR genres_changed OR link_changed THEN 'outdated' ELSE 'current' END AS state,
           n_links, title_changed, genres_changed, link_changed
    FROM flagged; -- one row per movie of either collection
    """,
)


def profile_enriched_movies(
    spark: SparkSession,
    source: Source,
    *,
    collection: str = "movies_full",
    query: str = COMPLETENESS_QUERY,
) -> DataFrame:
    """Count an enriched collection's documents and the non-null values in each field.

    Logs the schema and a preview before and after flattening. Empty strings and NaN count as non-null;
    `blank_value_counts` reports them separately. Pass ``query`` to run custom SQL on the flattened ``movies`` table.
    """
    enriched = read_collection(spark, source, collection, like="movies_full")
    flattened = flatten(enriched)
    log_schema(collection, enriched)
    log_preview(collection, enriched, 20)
    log_preview(f"{collection}, flattened", flattened, 20)
    return run_sql(spark, query, {"movies": flattened})


def non_null_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of non-null counts for the main enriched movie fields, without logging previews."""
    return flatten(read_collection(spark, source, "movies_full")).agg(
        *profiling.build_non_null_counts(COMPLETENESS_FIELDS)
    )


def blank_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, placeholder, empty, blank and populated values in each enriched movie field."""
    fields = read_collection(spark, source, "movies_full").select(
        "title", "genres", "tmdbid", "description.*"
    )
    return profiling.count_fill_states(fields)


def profile_users_and_movies(spark: SparkSession, source: Source) -> DataFrame:
    """Report user and movie row counts and the distributions of raw gender, age, occupation and genre values.

    Logs both schemas and previews of the documents, ratings and genres.
    """
    users = read_collection(spark, source, "users")
    movies = read_collection(spark, source, "movies")
    for name, documents in (("users", users), ("movies", movies)):
        log_schema(name, documents)
        log_preview(name, documents, 30)
    log_preview("ratings", entries(users), 20)
    log_preview("genres", explode_genre_tokens(movies), 20)
    return profiling.compute_distributions(users, movies)


def row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in the users and movies collections."""
    return profiling.sizes(
        {name: read_collection(spark, source, name) for name in ("users", "movies")}
    )


def users_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per gender."""
    return profiling.count_values(read_collection(spark, source, "users"), "gender")


def users_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per age, youngest first."""
    return profiling.count_values(
        read_collection(spark, source, "users"), "age"
    ).orderBy("age")


def users_by_occupation(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per occupation, sorted by occupation."""
    return profiling.count_values(
        read_collection(spark, source, "users"), "occupation"
    ).orderBy("occupation")


def movies_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Count movies per genre token, sorted by genre. A movie is counted once per token."""
    return profiling.count_values(
        explode_genre_tokens(read_collection(spark, source, "movies")), "genre"
    ).orderBy("genre")


def preview(
    spark: SparkSession, source: Source, *, collection: str = "movies", rows: int = 30
) -> DataFrame:
    """Return the first ``rows`` documents of a collection, ordered deterministically by id."""
    documents = read_collection(spark, source, collection)
    return documents.orderBy(documents.columns).limit(rows)


def audit_collections(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Run nine data quality checks on users, movies and links, returning checked and failed counts for each.

    Failing records are written to ``audit_quarantine`` with the check name.
    """
    users = read_collection(spark, source, "users")
    movies = read_collection(spark, source, "movies")
    links = read_links(spark, source)
    folder = resolve_output_folder(spark, output_dir, "audit_collections")
    violations = deliver(
        audit.find_violations(users, movies, links), f"{folder}/audit_quarantine"
    )
    return audit.summarise_violations(violations, users, movies, links)


def sql_over_tables(
    spark: SparkSession,
    source: Source,
    *,
    query: str = RATINGS_BY_LANGUAGE_QUERY,
    tables: dict[str, str] | None = None,
) -> DataFrame:
    """Run a SQL query over collections; by default, report rating statistics per original language.

    ``tables`` maps table names in the query to collections. The query runs verbatim, without creating or replacing
    any session views.
    """
    return run_sql(
        spark,
        query,
        _read_named_tables(
            spark, source, tables or {"users": "users", "movies_full": "movies_full"}
        ),
    )


def run_sql_script(
    spark: SparkSession,
    source: Source,
    *,
    statements: Sequence[str] = RECONCILIATION_SCRIPT,
    tables: dict[str, str] | None = None,
    on_result: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run SQL statements in order over collections; by default, reconcile the enriched movies with the catalog.

    Supports queries, temporary view definitions, DESCRIBE and EXPLAIN. ``tables`` maps table names to collections.
    Each result is passed to ``on_result``, and the last one is returned. No temporary views remain afterwards.
    """
    if not statements:
        raise ValueError("need at least one statement")
    tables = tables or {name: name for name in ("movies", "movies_id", "movies_full")}
    results = run_script(spark, statements, _read_named_tables(spark, source, tables))
    for result in results if on_result else ():
        on_result(result)
    return results[-1]


def _read_named_tables(
    spark: SparkSession, source: Source, tables: Mapping[str, str]
) -> dict[str, DataFrame]:
    return {
        name: read_collection(spark, source, collection)
        for name, collection in tables.items()
    }
