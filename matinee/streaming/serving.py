"""Streaming jobs that serve recommendations from a saved model and monitor its prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from matinee import defaults
from matinee.functions.dates import to_utc_date
from matinee.operators.evaluation import error_sums, combine_error_sums
from matinee.operators.ratings import (
    normalize_event_columns,
    is_complete_event,
    get_popular_movies,
)
from matinee.operators.serving import serve_requests, build_user_histories
from matinee.sources.collections import Source, read_collection
from matinee.sources.models import SERVED_MODEL, ModelRef, read_model
from matinee.sources.scratch import materialize, resolve_output_folder, new_scratch_path
from matinee.sources.tables import StoredTable, get_or_create_working_copy
from matinee.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_event_stream,
    run_batches,
    read_collection_stream,
)


def stream_serve_requests(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    model: ModelRef = SERVED_MODEL,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    length: int = defaults.LIST_LENGTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Serve each request once with the top-scoring popular movies the user had not rated as of the request time.

    User factors and ratings are bucketed by user once at startup, and each micro-batch processes only its own users.
    Recommendations are appended to ``answers``. Requests with no recommendations, because the user is not in the
    model or no candidate movies remain, are appended to ``unanswered_requests``.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_serve_requests")
    users_df = read_collection(spark, source, "users")
    events_df = normalize_event_columns(read_collection(spark, source, "rating_events"))
    factors = read_model(spark, source, model).for_movies(
        get_popular_movies(users_df, threshold)
    )
    candidates_df = materialize(factors.movies)
    histories_table = get_or_create_working_copy(
        build_user_histories(factors.users, users_df, events_df, candidates_df),
        new_scratch_path(spark),
        [],
        "user_id",
    )

    requests_df = read_collection_stream(
        spark, source, "user_requests", pace
    ).withColumnRenamed("userid", "user_id")
    schema = (
        "request_id bigint, rank int, user_id bigint, movie_id bigint, score double"
    )
    answers_table = StoredTable(spark, f"{output_path}/answers", schema)
    unanswered_table = StoredTable(
        spark, f"{output_path}/unanswered_requests", requests_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        histories_df = materialize(
            histories_table.read_matching(batch_df.select("user_id"))
        )
        recommendations_df = materialize(
            serve_requests(batch_df, histories_df, candidates_df, factors.rank, length)
        )
        answers_table.write(recommendations_df, batch_id)
        unanswered_table.write(
            batch_df.join(recommendations_df, "request_id", "left_anti"), batch_id
        )

    run_batches(
        deduplicate_stream(requests_df, "request_id"),
        process_batch,
        f"{output_path}/_progress/answers",
        pace,
    )
    return answers_table.read()


def stream_model_error(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    model: ModelRef = SERVED_MODEL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track a saved model's error per UTC rating date in ``daily_error`` to detect when it needs retraining.

    The table also stores each day's error sums, so late events can be merged incrementally into their rating date.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_model_error")
    factors = read_model(spark, source, model)
    sums_schema = "n_scored bigint, n_dropped bigint, squared double, absolute double"
    schema = f"rated_day date, {sums_schema}, rmse double, mae double"
    daily_error_table = StoredTable(
        spark, f"{output_path}/daily_error", schema, ["rated_day"], "rated_day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sums_df = materialize(error_sums(factors.predict(batch_df), "rated_day"))
        existing_sums_df = daily_error_table.read_matching(
            batch_sums_df.select("rated_day")
        ).select(batch_sums_df.columns)
        daily_error_table.write(
            combine_error_sums(batch_sums_df.union(existing_sums_df), "rated_day"),
            batch_id,
        )

    valid_events_df = deduplicate_stream(
        read_event_stream(spark, source, pace).where(
            is_complete_event() & isnotnull("rated_at")
        )
    )
    ratings_df = valid_events_df.select(
        "event_id",
        "user_id",
        "movie_id",
        "rating",
        to_utc_date("rated_at").alias("rated_day"),
    )
    run_batches(ratings_df, process_batch, f"{output_path}/_progress/daily_error", pace)
    return daily_error_table.read().drop("squared", "absolute")
