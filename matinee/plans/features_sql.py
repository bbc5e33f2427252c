"""DuckDB SQL equivalents of the jobs in `matinee.plans.features` that produce exact results."""

from matinee.plans.common_sql import build_statement

ONE_HOT_GENRES = build_statement("""
    SELECT movie_id, [coalesce(list_contains(string_split(genres, '|'), g), false)::INT FOR g IN known] AS flags,
           coalesce(list_sum(flags), 0)::INT AS n_genres
    FROM catalogue, (SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) AS known FROM movie_genres)
""")

DESCRIPTION_TFIDF = r"""
    WITH runs AS (
        SELECT _id AS movie_id, unnest(regexp_extract_all(
            concat_ws(' ', title, description.overview, description.tag_line), '[\p{L}\p{N}]+')) AS run
        FROM movies_full),
    counts AS (SELECT movie_id, lower(run) AS term, count(*) AS tf FROM runs GROUP BY 1, 2)
    SELECT *, count(*) OVER (PARTITION BY term) AS df,
           tf * ln(((SELECT count(*) FROM movies_full) + 1) / (df + 1)) AS tfidf
    FROM counts
"""

ASSEMBLE_MOVIE_FEATURES = build_statement("""
    WITH raw AS (
        SELECT _id AS movie_id, description.adult::DOUBLE AS adult,
               CASE WHEN description.vote_count >= 0 THEN ln(1 + description.vote_count::DOUBLE) END AS log_votes,
               CASE WHEN isfinite(description.vote_average) THEN description.vote_average END AS vote_average,
               ln(1 + coalesce(n, 0)) AS log_ratings, mean_rating
        FROM movies_full
        LEFT JOIN (SELECT movie_id AS _id, count(*) AS n, avg(rating) AS mean_rating FROM ratings GROUP BY 1)
        USING (_id))
    SELECT *, coalesce(CASE WHEN min(raw_value) OVER own < max(raw_value) OVER own
                            THEN (raw_value - avg(raw_value) OVER own) / stddev_samp(raw_value) OVER own END, 0)
              AS scaled_value
    FROM raw UNPIVOT INCLUDE NULLS (raw_value FOR feature IN (COLUMNS(* EXCLUDE (movie_id))))
    WINDOW own AS (PARTITION BY feature)
""")
