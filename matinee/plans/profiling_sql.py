"""DuckDB SQL equivalents of the jobs in `matinee.plans.profiling`."""

from matinee.plans.common_sql import SEGMENTS_LATERAL, build_statement

_NON_NULL_COUNT_EXPRS = """
    count(genres) AS n_genres, count(description.overview) AS n_overview, count(description.adult) AS n_adult,
    count(description.original_language) AS n_original_language,
    count(description.release_date) AS n_release_date, count(description.vote_count) AS n_vote_count,
    count(description.vote_average) AS n_vote_average
"""

PROFILE_ENRICHED_MOVIES = (
    f"SELECT count(*) AS n_movies, {_NON_NULL_COUNT_EXPRS} FROM movies_full"
)

NON_NULL_COUNTS = f"SELECT {_NON_NULL_COUNT_EXPRS} FROM movies_full"

BLANK_VALUE_COUNTS = r"""
    WITH cells AS (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT title, genres, tmdbid, description.* FROM movies_full))
        UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(*)))),
    states AS (
        SELECT field, CASE WHEN text IS NULL THEN 'null'
                           WHEN text = 'null' OR field = 'vote_average' AND text LIKE '%nan' THEN 'placeholder'
                           WHEN text IN ('', '""') THEN 'empty'
                           WHEN regexp_full_match(text, '[ \t\r\n]+|"[ \t\r\n]+"') THEN 'blank'
                           ELSE 'filled' END AS state
        FROM cells)
    SELECT field, count(*) FILTER (state = 'null') AS n_null,
           count(*) FILTER (state = 'placeholder') AS n_placeholder,
           count(*) FILTER (state = 'empty') AS n_empty, count(*) FILTER (state = 'blank') AS n_blank,
           count(*) FILTER (state = 'filled') AS n_filled
    FROM unnest(['title', 'genres', 'tmdbid', 'overview', 'tag_line', 'adult', 'original_language',
                 'release_date', 'vote_count', 'vote_average']) fields(field)
    LEFT JOIN states USING (field) GROUP BY field
"""

PROFILE_USERS_AND_MOVIES = f"""
    SELECT *, row_number() OVER (
        PARTITION BY dimension
        ORDER BY CASE WHEN dimension = 'age' THEN dim_value::INT END NULLS FIRST, dim_value NULLS FIRST
    )::INT AS sort_order
    FROM (SELECT dimension, dim_value, count(*) AS n FROM users, {SEGMENTS_LATERAL}
          WHERE dimension <> 'all' GROUP BY ALL
          UNION ALL SELECT 'genre', genre, count(*)
          FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies) GROUP BY genre
          UNION ALL SELECT 'users', NULL, count(*) FROM users
          UNION ALL SELECT 'movies', NULL, count(*) FROM movies)
"""

ROW_COUNTS = """
    SELECT 'users' AS collection, count(*) AS n FROM users UNION ALL SELECT 'movies', count(*) FROM movies
"""

USERS_BY_GENDER = "SELECT gender, count(*) AS n FROM users GROUP BY gender"

USERS_BY_AGE = "SELECT age, count(*) AS n FROM users GROUP BY age"

USERS_BY_OCCUPATION = "SELECT occupation, count(*) AS n FROM users GROUP BY occupation"

MOVIES_BY_GENRE = """
    SELECT genre, count(*) AS n FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
    GROUP BY genre
"""

PREVIEW = "SELECT * FROM movies ORDER BY _id LIMIT 30"

AUDIT_COLLECTIONS = build_statement("""
    WITH link_counts AS (
        SELECT count(DISTINCT tmdb_id) AS n FROM catalogue LEFT JOIN links USING (movie_id) GROUP BY movie_id)
    SELECT 'no_ratings' AS check_name, count(*) AS n_checked,
           count(*) FILTER (coalesce(len(movies), 0) = 0) AS n_failed FROM users
    UNION ALL SELECT 'null_field', count(*), count(*) FILTER (movie_id IS NULL OR rating IS NULL) FROM entries
    UNION ALL SELECT 'off_scale', count(*), count(*) FILTER (rating NOT BETWEEN 1 AND 5) FROM entries
    UNION ALL SELECT 'unknown_movie', count(*), count(movie_id) - count(_id)
              FROM entries LEFT JOIN movies ON movie_id = _id
    UNION ALL SELECT 'repeated_movie', count(*),
                     count(movie_id) - count(DISTINCT (user_id, movie_id)) FILTER (movie_id IS NOT NULL)
              FROM entries
    UNION ALL SELECT 'orphan_link', count(*), count(*) - count(_id)
              FROM movies_id LEFT JOIN movies ON movieid = _id
    UNION ALL SELECT 'bad_external_id', count(*), (SELECT count(*) FROM links WHERE number IS NULL)
              FROM movies_id
    UNION ALL SELECT 'no_link', count(*), count(*) FILTER (n = 0) FROM link_counts
    UNION ALL SELECT 'several_links', count(*), count(*) FILTER (n > 1) FROM link_counts
""")

SQL_OVER_TABLES = build_statement("""
    SELECT description.original_language AS original_language, count(*) AS n_ratings,
           count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM ratings JOIN movies_full ON movie_id = _id GROUP BY 1
""")

RUN_SQL_SCRIPT = build_statement("""
    SELECT movie_id,
           CASE WHEN listed IS NULL THEN 'withdrawn' WHEN n_links = 0 THEN 'unlinked'
                WHEN kept IS NULL THEN 'not_stored'
                WHEN title_changed OR genres_changed OR link_changed THEN 'outdated' ELSE 'current' END AS state,
           n_links, title_changed, genres_changed, link_changed
    FROM (SELECT coalesce(m._id, f._id) AS movie_id, m._id AS listed, f._id AS kept,
                 coalesce(len(ids), 0) AS n_links,
                 CASE WHEN m._id = f._id THEN m.title IS DISTINCT FROM f.title END AS title_changed,
                 CASE WHEN m._id = f._id THEN m.genres IS DISTINCT FROM f.genres END AS genres_changed,
                 CASE WHEN m._id = f._id THEN NOT coalesce(list_contains(ids, tmdbid), false) END AS link_changed
          FROM movies m
          LEFT JOIN (SELECT movie_id AS linked, list(DISTINCT tmdb_id) AS ids FROM links GROUP BY 1) ON linked = m._id
          FULL JOIN movies_full f ON f._id = m._id)
""")
