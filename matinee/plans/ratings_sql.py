"""DuckDB SQL equivalents of the jobs in `matinee.plans.ratings`."""

from matinee.plans.common_sql import build_statement

UNNEST_RATINGS = build_statement(
    "SELECT user_id, position, movie_id, rating FROM entries"
)

RATING_TRIPLES = build_statement(
    "SELECT user_id, movie_id, rating::DOUBLE AS rating FROM ratings"
)

USER_RATINGS = build_statement(
    "SELECT user_id, position, movie_id, rating FROM entries JOIN requested USING (user_id)"
)

RATINGS_PER_MOVIE = build_statement("""
    SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users, count(rating) AS n_rated,
           avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
    FROM entries GROUP BY movie_id
""")

POPULAR_MOVIES = build_statement("""
    SELECT movie_id, n_entries AS n, row_number() OVER (ORDER BY n_entries DESC, movie_id)::INT AS rank,
           title, genres
    FROM popular LEFT JOIN catalogue USING (movie_id)
""")

USER_PREFERENCES = build_statement("""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST, movie_id)::INT AS rank,
           movie_id, rating, title, genres
    FROM entries LEFT JOIN catalogue USING (movie_id) WHERE movie_id IS NOT NULL QUALIFY rank <= 20
""")

STABLE_TUNING_SPLIT = build_statement("""
    SELECT user_id, movie_id, rating, (mixed * mixed % 2147483647 % 100)::INT AS bucket,
           CASE WHEN bucket < 64 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS fold
    FROM (SELECT *, (48271 * user_id::HUGEINT + 69621 * movie_id::HUGEINT + 42) % 2147483647 AS mixed
          FROM ratings)
""")
