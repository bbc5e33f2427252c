"""The declared schema of each collection, in DDL."""

# The seven fields that the description service returns for a movie.
DESCRIPTION_FIELDS = {
    "overview": "string",
    "tag_line": "string",
    "adult": "boolean",
    "original_language": "string",
    "release_date": "string",
    "vote_count": "int",
    "vote_average": "double",
}
DESCRIPTION_TYPE = f"struct<{', '.join(f'{name} {data_type}' for name, data_type in DESCRIPTION_FIELDS.items())}>"
RATING_LIST_TYPE = "array<struct<movieid bigint, rating int>>"

SCHEMAS = {
    "users": f"_id bigint, gender string, age int, occupation string, movies {RATING_LIST_TYPE}",
    "movies": "_id bigint, title string, genres string",
    "movies_id": "movieid bigint, tmdbid string",
    "movies_full": f"_id bigint, title string, genres string, tmdbid string, description {DESCRIPTION_TYPE}",
    "movie_payloads": (
        "fetch_id bigint, tmdb_id bigint, fetched_at timestamp, http_status int, payload string"
    ),
    "rating_events": (
        "event_id bigint, userid bigint, movieid bigint, rating int, "
        "rated_at timestamp, received_at timestamp"
    ),
    "user_docs": "line_id bigint, exported_at timestamp, doc string",
    "user_requests": "request_id bigint, userid bigint, requested_at timestamp",
    "saved_models": "model_name string, model_rank int, num_iter int, reg_lambda double, saved_at timestamp",
    "user_factors": "userid bigint, model_name string, features array<float>",
    "movie_factors": "movieid bigint, model_name string, features array<float>",
    "movie_vectors": "movieid bigint, features array<double>",
}
