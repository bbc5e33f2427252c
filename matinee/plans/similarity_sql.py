"""DuckDB SQL reference queries for the exact jobs in `matinee.plans.similarity`."""

from matinee.plans.common_sql import cosine_similarity_sql, build_statement

SIMILAR_MOVIES = build_statement(f"""
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, similar_movie_id)::INT AS rank,
           similar_movie_id, cosine
    FROM (SELECT a.movie_id, b.movie_id AS similar_movie_id, {cosine_similarity_sql("a.traits", "b.traits")} AS cosine
          FROM item_vectors a, item_vectors b
          WHERE a.movie_id <> b.movie_id AND b.movie_id IN (SELECT movie_id FROM popular))
    WHERE cosine IS NOT NULL QUALIFY rank <= 7
""")

CO_RATED_MOVIES = build_statement("""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
        FROM (SELECT DISTINCT user_id, movie_id FROM entries JOIN popular USING (movie_id)))
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_movie_id)::INT AS rank,
           other_movie_id, n_common, jaccard
    FROM (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
                 count(*) / (any_value(a.audience + b.audience) - count(*)) AS jaccard
          FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2)
    QUALIFY rank <= 7
""")
