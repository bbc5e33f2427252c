"""DuckDB reference queries for the jobs in `matinee.plans.catalog`."""

from matinee.plans.common_sql import build_statement

EXTERNAL_IDS = "SELECT tmdbid AS tmdb_id FROM movies_id"

VALID_LINKS = build_statement("SELECT movie_id, tmdb_id FROM links")

LINK_MOVIES = build_statement(
    "SELECT movie_id, title, genres, tmdb_id FROM catalogue JOIN links USING (movie_id)"
)

FLATTEN_DESCRIPTION = "SELECT _id AS movie_id, title, genres, tmdbid AS tmdb_id, description.* FROM movies_full"

EXPLODE_GENRES = """
    SELECT _id AS movie_id, generate_subscripts(string_split(genres, '|'), 1)::INT AS position,
           unnest(string_split(genres, '|')) AS genre, title
    FROM movies
"""

MOVIE_LOOKUP = build_statement("""
    SELECT event_id, user_id, movie_id, rating, title, genres FROM events JOIN catalogue USING (movie_id)
""")

ATTACH_TITLES = build_statement("""
    SELECT user_id, position, movie_id, rating, title, genres FROM entries LEFT JOIN catalogue USING (movie_id)
""")

PARSE_RELEASE_DATES = r"""
    WITH texts AS (
        SELECT _id AS movie_id, regexp_replace(description.release_date, '(?s)^"(.*)"$', '\1') AS text,
               try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS title_year
        FROM movies_full),
    dated AS (
        SELECT *, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                       THEN try_cast(text AS DATE) END AS release_date
        FROM texts)
    SELECT movie_id, CASE WHEN coalesce(text, '') IN ('', 'null') THEN 'missing'
                          WHEN release_date IS NULL THEN 'invalid' ELSE 'ok' END AS status,
           release_date, title_year, (year(release_date) - title_year)::INT AS year_gap
    FROM dated
"""
