"""DuckDB SQL equivalents of the jobs in `matinee.plans.recommendations` that produce exact results."""

from matinee.plans.common_sql import cosine_similarity_sql, build_statement
from matinee.plans.features_sql import DESCRIPTION_TFIDF

TOP_K_SCORES = build_statement(
    "SELECT * FROM top_lists WHERE user_id IN (SELECT _id FROM users)"
)

RECOMMEND_FROM_SAVED_MODEL = build_statement("""
    SELECT * FROM top_lists LEFT JOIN catalogue USING (movie_id) WHERE user_id IN (SELECT _id FROM users)
""")

CANDIDATE_PAIRS = build_statement("""
    SELECT _id AS user_id, (SELECT count(*) FROM popular) AS n_candidates,
           (SELECT count(*) FROM popular) - count(DISTINCT movie_id) AS n_unseen
    FROM users LEFT JOIN (entries JOIN popular USING (movie_id)) ON _id = user_id GROUP BY _id
""")

USER_REPORT = build_statement("""
    SELECT * FROM (
        SELECT user_id, 'preference' AS section,
               row_number() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST, movie_id)::INT AS rank,
               movie_id, rating, NULL AS score
        FROM entries WHERE movie_id IS NOT NULL QUALIFY rank <= 20
        UNION ALL SELECT user_id, 'recommendation', rank, movie_id, NULL, score FROM top_lists)
    JOIN requested USING (user_id) LEFT JOIN catalogue USING (movie_id)
""")

RECOMMEND_UNSEEN_MOVIES = build_statement("""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score, title, genres
    FROM scores ANTI JOIN entries USING (user_id, movie_id) LEFT JOIN catalogue USING (movie_id)
    WHERE user_id IN (SELECT _id FROM users) QUALIFY rank <= 7
""")

RECOMMEND_WITH_FALLBACK = build_statement("""
    SELECT *, 'model' AS source FROM top_lists JOIN requested USING (user_id)
    UNION ALL
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, movie_id)::INT AS rank,
           movie_id, mean_rating, 'fallback'
    FROM (requested ANTI JOIN user_vectors USING (user_id)), popular WHERE n_ratings > 0 QUALIFY rank <= 7
""")

RECOMMEND_BY_GENRE = build_statement("""
    SELECT user_id, genre,
           row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM scores JOIN requested USING (user_id) JOIN movie_genres USING (movie_id) QUALIFY rank <= 7
""")

EXPLAIN_RECOMMENDATIONS = build_statement(f"""
    WITH lists AS (FROM top_lists JOIN requested USING (user_id) JOIN item_vectors USING (movie_id)),
    liked AS (
        SELECT user_id, movie_id AS reason_movie_id, traits AS reason
        FROM entries JOIN item_vectors USING (movie_id) WHERE rating >= 4),
    reasons AS (
        SELECT user_id, rank, reason_movie_id, {cosine_similarity_sql("traits", "reason")} AS cosine
        FROM lists JOIN liked USING (user_id) WHERE movie_id <> reason_movie_id AND cosine IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(cosine, 9) DESC, reason_movie_id) = 1)
    SELECT user_id, rank, movie_id, reason_movie_id, cosine FROM lists LEFT JOIN reasons USING (user_id, rank)
""")

TOP_USERS_PER_MOVIE = build_statement("""
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id)::INT AS rank,
           user_id, score
    FROM scores ANTI JOIN entries USING (user_id, movie_id)
    WHERE user_id IN (SELECT _id FROM users) QUALIFY rank <= 100
""")

RECOMMEND_BY_CONTENT = build_statement(f"""
    WITH vectors AS MATERIALIZED (
        SELECT movie_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY movie_id)) AS weight
        FROM ({DESCRIPTION_TFIDF}) WHERE tfidf > 0),
    liked AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n_liked
        FROM (SELECT DISTINCT user_id, movie_id FROM ratings
              WHERE rating >= 4 AND movie_id IN (SELECT movie_id FROM vectors))),
    profiles AS (
        SELECT user_id, n_liked, term, sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY user_id)) AS interest
        FROM liked JOIN vectors USING (movie_id) GROUP BY user_id, n_liked, term),
    cosines AS (
        SELECT user_id, movie_id, sum(interest * weight) AS score, n_liked
        FROM profiles JOIN vectors USING (term) WHERE movie_id IN (SELECT movie_id FROM popular) GROUP BY ALL)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
           movie_id, score, n_liked
    FROM cosines ANTI JOIN entries USING (user_id, movie_id) QUALIFY rank <= 7
""")
