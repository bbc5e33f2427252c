"""DuckDB SQL equivalents of the jobs in `matinee.plans.insights`."""

from matinee.plans.common_sql import SEGMENTS_LATERAL, build_statement

TOP_RATED_PER_GENRE = build_statement("""
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, movie_id)::INT AS rank,
           movie_id, title, n_ratings, mean_rating
    FROM popular JOIN movie_genres USING (movie_id) JOIN catalogue USING (movie_id)
    WHERE n_ratings > 0 QUALIFY rank <= 7
""")

GENRE_RATINGS_BY_DEMOGRAPHIC = build_statement(f"""
    SELECT genre, dimension, dim_value, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating
    FROM ratings JOIN movie_genres USING (movie_id), {SEGMENTS_LATERAL} GROUP BY ALL
""")

USER_GENRE_PROFILES = build_statement("""
    SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY user_id) AS share,
           row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, mean_rating DESC, genre)::INT AS rank
    FROM (SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
          FROM ratings JOIN movie_genres USING (movie_id) GROUP BY ALL)
""")

RATINGS_VS_EXTERNAL_VOTES = build_statement("""
    SELECT genre, count(*) AS n_movies, avg(own) AS mean_rating, avg(vote) AS mean_vote,
           CASE WHEN min(own) < max(own) AND min(vote) < max(vote) THEN corr(own, vote) END AS correlation
    FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, mean_rating AS own,
                 description.vote_average AS vote
          FROM popular JOIN movies_full ON movie_id = _id
          WHERE n_ratings > 0 AND description.vote_count > 0 AND isfinite(description.vote_average))
    WHERE genre <> '' GROUP BY genre
""")

APPROX_HEAVY_MOVIES = """
    SELECT movieid AS movie_id, count(*) AS n_estimate, (SELECT count(movieid) FROM rating_events) AS n_total
    FROM rating_events WHERE movieid IS NOT NULL GROUP BY movieid
    HAVING count(*) * 200 >= (SELECT count(movieid) FROM rating_events)
"""
