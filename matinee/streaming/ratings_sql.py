"""DuckDB reference queries for the final output of the streams in `matinee.streaming.ratings`."""

from matinee.plans.common_sql import build_statement

STREAM_INGEST_RATINGS = build_statement("""
    SELECT event_id, user_id, movie_id, rating, rated_at, received_day,
           CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'rejected'
                WHEN epoch_us(received_at) - epoch_us(rated_at) > 86400000000 THEN 'late'
                ELSE 'accepted' END AS outcome
    FROM events
""")

STREAM_LATEST_RATINGS = build_statement("""
    SELECT user_id, movie_id, rating, rated_at, event_id, count(*) OVER pair AS n_events
    FROM events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
""")
