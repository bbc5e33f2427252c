"""CTEs and helpers shared by the DuckDB reference queries.

The queries define each job's expected output as simply as possible, even if that means brute force. They run
against views named after the collections and are intended for small datasets.
"""

_SHARED_CTES = r"""
WITH entries AS (
    SELECT user_id, position::INT AS position, entry.movieid AS movie_id, entry.rating AS rating,
           gender, age, occupation
    FROM (SELECT _id AS user_id, generate_subscripts(movies, 1) AS position, unnest(movies) AS entry, *
          FROM users)),
ratings AS (
    SELECT * FROM entries WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
popular AS (
    SELECT movie_id, count(*) AS n_entries, count(rating) AS n_ratings, avg(rating) AS mean_rating
    FROM entries WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 100),
catalogue AS (
    SELECT _id AS movie_id, title, genres FROM movies),
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT _id AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''),
links AS (
    SELECT movieid AS movie_id, tmdbid AS tmdb_id,
           CASE WHEN regexp_full_match(tmdbid, ' *[0-9]{1,18} *') THEN try_cast(tmdbid AS BIGINT) END AS number
    FROM movies_id WHERE tmdbid <> ''),
events AS (
    SELECT DISTINCT event_id, userid AS user_id, movieid AS movie_id, rating, rated_at, received_at,
           make_timestamp(epoch_us(rated_at))::DATE AS rated_day,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM rating_events),
requested AS (
    SELECT DISTINCT userid AS user_id FROM user_requests WHERE userid IS NOT NULL),
factors AS (
    SELECT side, id, model_name, features::DOUBLE[] AS features, len(features) AS size,
           len(list_filter(features, lambda x: isfinite(x))) = len(features) AS finite
    FROM (SELECT 'user' AS side, userid AS id, model_name, features FROM user_factors
          UNION ALL SELECT 'movie', movieid, model_name, features FROM movie_factors)),
user_vectors AS MATERIALIZED (
    SELECT id AS user_id, features AS taste FROM factors
    WHERE side = 'user' AND model_name = 'als_model' AND size = 10 AND finite),
item_vectors AS MATERIALIZED (
    SELECT id AS movie_id, features AS traits FROM factors
    WHERE side = 'movie' AND model_name = 'als_model' AND size = 10 AND finite),
scores AS (
    SELECT user_id, movie_id, list_dot_product(taste, traits) AS score
    FROM user_vectors, item_vectors WHERE movie_id IN (SELECT movie_id FROM popular)),
top_lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
           movie_id, score
    FROM scores QUALIFY rank <= 7),
responses AS (
    SELECT fetch_id, tmdb_id, fetched_at, http_status, payload,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'missing' WHEN good IS NULL THEN 'malformed'
                ELSE 'ok' END AS status,
           {'overview': good ->> 'overview', 'tag_line': good ->> 'tagline',
            'adult': (good ->> 'adult')::BOOLEAN, 'original_language': good ->> 'original_language',
            'release_date': good ->> 'release_date', 'vote_count': (good ->> 'vote_count')::INT,
            'vote_average': (good ->> 'vote_average')::DOUBLE} AS description
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_type(body) = 'OBJECT'
                          AND coalesce(json_type(body, 'adult'), 'NULL') IN ('NULL', 'BOOLEAN')
                          AND coalesce(json_type(body, 'vote_average'), 'NULL')
                              IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                          AND coalesce(json_type(body, 'vote_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                          AND try_cast(coalesce(body ->> 'vote_count', '0') AS INT) IS NOT NULL
                         THEN body END AS good
          FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
                FROM movie_payloads)))
"""

# Expands each row into one row per segment dimension: overall, gender, age and occupation.
SEGMENTS_LATERAL = """
    LATERAL (VALUES ('all', NULL), ('gender', gender), ('age', age::VARCHAR), ('occupation', occupation))
        segments(dimension, dim_value)
"""


def build_statement(query: str) -> str:
    """Wrap ``query`` in a complete SQL statement that defines the shared CTEs."""
    return f"{_SHARED_CTES} SELECT * FROM ({query})"


def cosine_similarity_sql(left: str, right: str) -> str:
    """Build a SQL expression for the cosine similarity of two lists; null if either is a zero vector."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"list_dot_product({left}, {right}) / nullif({norm_product}, 0)"
