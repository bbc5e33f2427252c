"""DuckDB reference queries for the jobs in `matinee.plans.enrichment`."""

from matinee.plans.common_sql import build_statement

_LATEST_SUCCESS_SUBQUERY = """
    (SELECT * EXCLUDE (tmdb_id), tmdb_id AS number FROM responses WHERE http_status = 200
     QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""

LOOKUP_DESCRIPTIONS = build_statement(f"""
    SELECT movie_id, tmdb_id, fetch_id, payload
    FROM catalogue JOIN links USING (movie_id) LEFT JOIN {_LATEST_SUCCESS_SUBQUERY} USING (number)
""")

PARSE_DESCRIPTIONS = build_statement(
    "SELECT fetch_id, tmdb_id, status, description.* FROM responses"
)

ENRICH_MOVIES = build_statement(f"""
    SELECT movie_id, title, genres, tmdb_id, coalesce(status, 'missing') AS status, description.*
    FROM catalogue
    JOIN (FROM links QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY tmdb_id) = 1) USING (movie_id)
    LEFT JOIN {_LATEST_SUCCESS_SUBQUERY} USING (number)
    UNION ALL
    SELECT _id, title, genres, tmdbid, 'kept', description.* FROM movies_full
    WHERE _id NOT IN (SELECT movie_id FROM catalogue JOIN links USING (movie_id))
""")


def _unquote_field_sql(field: str) -> str:
    return f"""
        CASE WHEN NOT was_quoted THEN {field}
             WHEN {field} LIKE '"%"' AND json_valid({field}) THEN json_extract_string({field}, '$')
             ELSE nullif({field}, 'null') END AS {field}
    """


REPAIR_QUOTED_DESCRIPTIONS = f"""
    SELECT _id AS movie_id, was_quoted, {_unquote_field_sql("overview")}, {_unquote_field_sql("tag_line")},
           {_unquote_field_sql("original_language")}, {_unquote_field_sql("release_date")}
    FROM (SELECT *, coalesce(original_language LIKE '"%' OR original_language = 'null', false) AS was_quoted
          FROM (SELECT _id, description.* FROM movies_full))
"""

ENRICHMENT_COVERAGE = build_statement("""
    SELECT movie_id,
           CASE WHEN count(links.tmdb_id) = 0 THEN 'no_link' WHEN count(number) = 0 THEN 'bad_link'
                WHEN count(fetch_id) = 0 THEN 'never_fetched'
                WHEN count(*) FILTER (http_status = 200) = 0 THEN 'failed'
                WHEN movie_id IN (SELECT _id FROM movies_full m WHERE m.description IS NOT NULL) THEN 'stored'
                ELSE 'not_stored' END AS stage,
           count(DISTINCT fetch_id) AS n_fetches, max(fetched_at) FILTER (http_status = 200) AS last_success_at,
           coalesce(any_value(n), 0) AS n_entries
    FROM catalogue LEFT JOIN links USING (movie_id) LEFT JOIN movie_payloads p ON p.tmdb_id = number
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM entries GROUP BY movie_id) USING (movie_id)
    GROUP BY movie_id
""")
