"""DuckDB reference queries for the jobs in `matinee.plans.documents`."""

from matinee.plans.common_sql import build_statement


def _is_json_type(expr: str, *json_types: str) -> str:
    return f"coalesce(json_type({expr}), 'NULL') IN {('NULL', *json_types)}"


def _is_integer(expr: str, sql_type: str) -> str:
    in_range = f"try_cast(coalesce(({expr}) ->> '$', '0') AS {sql_type}) IS NOT NULL"
    return f"{_is_json_type(expr, 'BIGINT', 'UBIGINT')} AND {in_range}"


_SCANNED_CTE = f"""
    WITH bodies AS (
        SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS body,
               coalesce(json_extract(body, '$.movies[*]'), []) AS items
        FROM user_docs),
    classified AS (
        SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                       WHEN NOT ({_is_integer("body -> '_id'", "BIGINT")}
                                 AND {_is_integer("body -> 'age'", "INT")}
                                 AND {_is_json_type("body -> 'gender'", "VARCHAR")}
                                 AND {_is_json_type("body -> 'occupation'", "VARCHAR")}
                                 AND {_is_json_type("body -> 'movies'", "ARRAY")}
                                 AND len(items) = len(list_filter(items, lambda item:
                                     {_is_json_type("item", "OBJECT")}
                                     AND {_is_integer("json_extract(item, 'movieid')", "BIGINT")}
                                     AND {_is_integer("json_extract(item, 'rating')", "INT")})))
                       THEN 'mistyped'
                       WHEN (body ->> '_id') IS NULL THEN 'no_id' ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN body END AS good
        FROM bodies),
    scanned AS (
        SELECT line_id, exported_at, status, (good ->> '_id')::BIGINT AS user_id, good ->> 'gender' AS gender,
               (good ->> 'age')::INT AS age, good ->> 'occupation' AS occupation,
               CASE WHEN status = 'ok' THEN len(items) END AS n_entries,
               CASE WHEN status = 'ok' THEN coalesce(list_sum((good ->> '$.movies[*].rating')::INT[]), 0)
               END::BIGINT AS rating_sum
        FROM classified)
"""

SCAN_COLLECTION = f"{_SCANNED_CTE} SELECT * EXCLUDE (exported_at) FROM scanned"

INFER_COLLECTION_SCHEMA = r"""
    WITH bodies AS MATERIALIZED (
        SELECT line_id, doc FROM user_docs WHERE CASE WHEN json_valid(doc) THEN json_type(doc) END = 'OBJECT')
    SELECT replace(regexp_replace(fullkey[3:], '\[[0-9]+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS json_type,
           count(*) AS n_values, count(DISTINCT line_id) AS n_docs
    FROM bodies, json_tree(doc) WHERE fullkey <> '$' GROUP BY 1, 2
"""

WRITE_COLLECTION = f"""
    {_SCANNED_CTE},
    winners AS (
        SELECT * FROM scanned WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, line_id DESC) = 1)
    SELECT user_id, CASE WHEN user_id IN (SELECT _id FROM users) THEN 'replaced' ELSE 'inserted' END AS outcome,
           gender, age, occupation, n_entries, rating_sum
    FROM winners
    UNION ALL
    SELECT _id, 'kept', gender, age, occupation, coalesce(len(movies), 0),
           coalesce(list_sum(list_transform(movies, lambda entry: entry.rating)), 0)::BIGINT
    FROM users WHERE _id NOT IN (SELECT user_id FROM winners)
"""

MERGE_RATINGS_INTO_USERS = build_statement("""
    WITH winners AS (
        SELECT user_id, movie_id, rating FROM events
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1)
    SELECT *, 'event' AS source FROM winners
    UNION ALL SELECT user_id, movie_id, rating, 'stored' FROM entries ANTI JOIN winners USING (user_id, movie_id)
""")

EXPORT_COLLECTION = "SELECT 'movies_full' AS collection, count(*) AS n FROM movies_full"
