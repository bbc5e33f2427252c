"""DuckDB reference queries for the jobs in `matinee.plans.clustering` that have exact results."""

_POINTS_CTE = """
    WITH points AS MATERIALIZED (
        SELECT movieid AS movie_id, features, nullif(split_part(genres, '|', 1), '') AS genre
        FROM movie_vectors LEFT JOIN movies ON movieid = _id
        WHERE len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16)
"""

KMEANS_ASSIGN = f"""
    {_POINTS_CTE},
    centres AS (
        SELECT genre AS nearest_genre, list(mean ORDER BY dim) AS centre
        FROM (SELECT genre, dim, avg(features[dim]) AS mean FROM points, range(1, 17) dims(dim)
              WHERE genre IS NOT NULL GROUP BY genre, dim)
        GROUP BY genre)
    SELECT movie_id, genre AS own_genre, nearest_genre, list_distance(features, centre) ** 2 AS squared_distance
    FROM points LEFT JOIN centres ON true
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(squared_distance, 9), nearest_genre) = 1
"""

SILHOUETTE = f"""
    {_POINTS_CTE},
    grouped AS (FROM points WHERE genre IS NOT NULL),
    to_groups AS (
        SELECT p.movie_id, p.genre = q.genre AS is_own, avg(list_distance(p.features, q.features) ** 2) AS mean
        FROM grouped p JOIN grouped q ON p.movie_id <> q.movie_id GROUP BY p.movie_id, p.genre, q.genre),
    sides AS (
        SELECT movie_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
        FROM to_groups GROUP BY movie_id),
    scored AS (
        SELECT genre, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                           ELSE (b - a) / greatest(a, b) END AS score
        FROM grouped LEFT JOIN sides USING (movie_id))
    SELECT genre, count(*) AS n_points, avg(score) AS silhouette, (SELECT avg(score) FROM scored) AS overall
    FROM scored GROUP BY genre
"""
