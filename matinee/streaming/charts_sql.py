"""DuckDB SQL reference queries for the final output of the streaming jobs in `matinee.streaming.charts`."""

from matinee.plans.common_sql import build_statement

STREAM_POPULAR_MOVIES = build_statement("""
    SELECT movie_id, count(*) - count(received_at) AS n_stored, count(received_at) AS n_streamed,
           list(received_at ORDER BY received_at NULLS FIRST)[101] AS popular_since
    FROM (SELECT movie_id, received_at FROM events UNION ALL SELECT movie_id, NULL FROM entries)
    WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 100
""")

STREAM_TRENDING_MOVIES = build_statement("""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, movie_id)::INT AS rank,
           movie_id, title, n_ratings, mean_rating
    FROM (SELECT rated_day - back::INT AS window_start, movie_id, count(*) AS n_ratings,
                 avg(rating) AS mean_rating
          FROM events, range(7) days(back)
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
    LEFT JOIN catalogue USING (movie_id) QUALIFY rank <= 7
""")
