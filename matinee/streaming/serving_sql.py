"""DuckDB reference queries for the final output of the streams in `matinee.streaming.serving`."""

from matinee.plans.common_sql import build_statement
from matinee.plans.evaluation_sql import ERROR_METRICS, with_errors

STREAM_SERVE_REQUESTS = build_statement("""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id)::INT AS rank,
           user_id, movie_id, score
    FROM (SELECT DISTINCT * FROM user_requests)
    JOIN (FROM scores ANTI JOIN entries USING (user_id, movie_id)) s ON userid = user_id
    WHERE NOT EXISTS (FROM events e
                      WHERE e.user_id = s.user_id AND e.movie_id = s.movie_id AND received_at <= requested_at)
    QUALIFY rank <= 7
""")

STREAM_MODEL_ERROR = build_statement(f"""
    SELECT rated_day, {ERROR_METRICS} FROM {with_errors("events")}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    GROUP BY rated_day
""")
