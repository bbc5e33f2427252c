"""DuckDB SQL equivalents of the jobs in `matinee.plans.evaluation`."""

from matinee.plans.common_sql import SEGMENTS_LATERAL, build_statement

ERROR_METRICS = """
    count(error) AS n_scored, count(rating) - count(error) AS n_dropped,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
"""


def with_errors(ratings_table: str) -> str:
    """Build a subquery that adds the saved model's prediction ``error`` to each rating, or null if unscored."""
    return f"""
        (SELECT *, rating - list_dot_product(taste, traits) AS error
         FROM {ratings_table} LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (movie_id))
    """


CHECK_SAVED_MODELS = build_statement("""
    SELECT model_name, model_rank, count(*) FILTER (side = 'user') AS n_users,
           count(*) FILTER (side = 'movie') AS n_movies,
           count(*) FILTER (side = 'user' AND (NOT finite OR size <> model_rank)) AS n_bad_users,
           count(*) FILTER (side = 'movie' AND (NOT finite OR size <> model_rank)) AS n_bad_movies,
           CASE WHEN model_rank IS NULL THEN 'no_metadata' WHEN n_users + n_movies = 0 THEN 'no_factors'
                WHEN n_users = n_bad_users OR n_movies = n_bad_movies THEN 'incomplete'
                WHEN n_bad_users + n_bad_movies > 0 THEN 'flawed' ELSE 'ok' END AS status
    FROM saved_models FULL JOIN factors USING (model_name) GROUP BY model_name, model_rank
""")

BEST_PARAMS = build_statement("""
    WITH sound AS MATERIALIZED (FROM factors JOIN saved_models USING (model_name) WHERE finite AND size = model_rank),
    errors AS (
        SELECT u.model_name, rating - list_dot_product(u.features, m.features) AS error
        FROM ratings JOIN sound u ON u.side = 'user' AND u.id = user_id
        JOIN sound m ON m.side = 'movie' AND m.id = movie_id AND m.model_name = u.model_name),
    measured AS (
        SELECT model_name, model_rank, num_iter, reg_lambda, count(error) AS n_scored,
               (SELECT count(*) FROM ratings) - count(error) AS n_dropped, sqrt(avg(error * error)) AS rmse
        FROM saved_models LEFT JOIN errors USING (model_name) GROUP BY 1, 2, 3, 4)
    SELECT *, rmse IS NOT NULL AND row_number() OVER (
        ORDER BY round(rmse, 9), model_rank, num_iter, reg_lambda, model_name) = 1 AS is_best
    FROM measured
""")

ALS_PREDICT = build_statement("""
    SELECT DISTINCT user_id, movie_id, list_dot_product(taste, traits) AS prediction
    FROM events JOIN user_vectors USING (user_id) JOIN item_vectors USING (movie_id)
""")

ACTUAL_VS_PREDICTED = build_statement("""
    SELECT user_id, movie_id, rating, list_dot_product(taste, traits) AS prediction
    FROM ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (movie_id)
""")

ALS_EVALUATE = build_statement(f"SELECT {ERROR_METRICS} FROM {with_errors('ratings')}")

RMSE = build_statement(
    f"SELECT sqrt(avg(error * error)) AS rmse FROM {with_errors('events')}"
)

RMSE_BY_SEGMENT = build_statement(f"""
    SELECT dimension, dim_value, {ERROR_METRICS} FROM {with_errors("ratings")}, {SEGMENTS_LATERAL}
    WHERE dimension <> 'all' GROUP BY dimension, dim_value
    UNION ALL SELECT 'all', NULL, {ERROR_METRICS} FROM {with_errors("ratings")}
""")

RANKING_METRICS = build_statement("""
    WITH relevant AS (
        SELECT DISTINCT user_id, movie_id FROM events SEMI JOIN user_vectors USING (user_id)
        WHERE rating >= 4 AND movie_id IS NOT NULL AND user_id IN (SELECT _id FROM users)),
    totals AS (
        SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits, sum(1 / log2(rank + 1)) AS gain
        FROM relevant LEFT JOIN top_lists USING (user_id, movie_id) GROUP BY user_id)
    SELECT user_id, n_relevant, n_hits, n_hits / 7 AS precision_at_7, n_hits / n_relevant AS recall_at_7,
           coalesce(gain, 0) / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(7, n_relevant))])
               AS ndcg_at_7
    FROM totals
""")

RECOMMENDATION_EXPOSURE = build_statement("""
    WITH served AS (FROM user_vectors WHERE user_id IN (SELECT _id FROM users))
    SELECT movie_id, n_entries, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
           count(rank) / (SELECT nullif(count(*), 0) FROM served) AS list_share
    FROM popular LEFT JOIN (FROM top_lists SEMI JOIN served USING (user_id)) USING (movie_id)
    GROUP BY movie_id, n_entries
""")

COMPARE_MODEL_LISTS = build_statement("""
    WITH trial AS MATERIALIZED (FROM factors WHERE model_name = 'trial_b' AND size = 7 AND finite),
    trial_lists AS (
        SELECT u.id AS _id, list(m.id ORDER BY list_dot_product(u.features, m.features) DESC, m.id)[:7] AS new
        FROM trial u, trial m
        WHERE u.side = 'user' AND m.side = 'movie' AND m.id IN (SELECT movie_id FROM popular) GROUP BY u.id),
    current_lists AS (SELECT user_id AS _id, list(movie_id ORDER BY rank) AS old FROM top_lists GROUP BY user_id)
    SELECT _id AS user_id, coalesce(len(old), 0)::INT AS n_current, coalesce(len(new), 0)::INT AS n_trial,
           coalesce(len(list_intersect(old, new)), 0)::INT AS n_common, old[1] = new[1] AS same_first
    FROM users LEFT JOIN current_lists USING (_id) LEFT JOIN trial_lists USING (_id)
""")

COLD_START_REPORT = build_statement("""
    SELECT *, n_events / sum(n_events) OVER (PARTITION BY month_start) AS share
    FROM (SELECT date_trunc('month', received_day)::DATE AS month_start,
                 CASE WHEN taste IS NULL AND traits IS NULL THEN 'new_both' WHEN taste IS NULL THEN 'new_user'
                      WHEN traits IS NULL THEN 'new_movie' ELSE 'scored' END AS coverage,
                 count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
          FROM events LEFT JOIN user_vectors USING (user_id) LEFT JOIN item_vectors USING (movie_id)
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2)
""")
