"""DuckDB SQL reference queries for the exact jobs in `matinee.plans.training`."""

from matinee.plans.common_sql import build_statement

_SERVED_FACTORS = "factors WHERE model_name = 'als_model' AND size = 10 AND finite"

ALS_SAVE = build_statement(
    f"SELECT side, count(*) AS n_vectors FROM {_SERVED_FACTORS} GROUP BY side"
)

ALS_LOAD = build_statement(f"SELECT side, id, features FROM {_SERVED_FACTORS}")


def _bias_update_sql(side: str, other_side: str, other_bias_table: str) -> str:
    return f"""
        SELECT {side}_id, count(*) AS n, sum(rating - (FROM mean) - bias) / (10 + count(*)) AS bias
        FROM ratings JOIN {other_bias_table} USING ({other_side}_id) GROUP BY {side}_id
    """


_BIAS_ITERATION_CTES = ", ".join(
    f"""movies_{step} AS ({_bias_update_sql("movie", "user", f"users_{step - 1}")}),
        users_{step} AS ({_bias_update_sql("user", "movie", f"movies_{step}")})"""
    for step in range(1, 11)
)

BIAS_BASELINE = build_statement(f"""
    WITH mean AS (SELECT avg(rating) FROM ratings),
         users_0 AS (SELECT _id AS user_id, 0 AS bias FROM users), {_BIAS_ITERATION_CTES}
    SELECT 'user' AS side, user_id AS id, n AS n_ratings, (FROM mean) + bias AS expected_rating FROM users_10
    UNION ALL SELECT 'movie', movie_id, n, (FROM mean) + bias FROM movies_10
""")
