"""DuckDB SQL reference query for the final output of the streaming job in `matinee.streaming.descriptions`."""

from matinee.plans.common_sql import build_statement

STREAM_REFRESH_DESCRIPTIONS = build_statement("""
    SELECT _id AS movie_id, fetch_id, unnest(CASE WHEN fetch_id IS NULL THEN m.description ELSE r.description END)
    FROM movies_full m
    LEFT JOIN responses r ON status = 'ok' AND tmdb_id = try_cast(regexp_extract(tmdbid, '^ *([0-9]{1,18}) *$', 1)
                                                                  AS BIGINT)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, fetch_id DESC) = 1
""")
