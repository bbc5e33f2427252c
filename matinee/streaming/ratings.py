"""Streaming jobs that ingest rating events and keep the rating matrix and user factors up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright, struct, when

from matinee import defaults
from matinee.functions.dates import MICROS_PER_HOUR, micros_between, to_utc_date
from matinee.operators.factors import coordinates
from matinee.operators.least_squares import fold_in_users
from matinee.operators.ratings import is_complete_event
from matinee.sources.collections import Source
from matinee.sources.models import SERVED_MODEL, ModelRef, read_model
from matinee.sources.scratch import resolve_output_folder
from matinee.sources.tables import StoredTable
from matinee.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_event_stream,
    run_batches,
    run_streams,
)

# Events are repartitioned by event ID without these low bits. This keeps the number of files per day small
# while limiting each task to 2^20 rows.
_FILE_ID_BITS = 20


def stream_ingest_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    late_hours: int = 24,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write each rating event exactly once to ``landed_ratings``, partitioned by the UTC date it was received.

    Events received more than ``late_hours`` after their rating time are still written, but are flagged as late.
    Events missing a user, movie or rating go to ``rejected_ratings``. Returns the union of both tables.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_ingest_ratings")
    is_late = micros_between("rated_at", "received_at") > late_hours * MICROS_PER_HOUR
    outcome = (
        when(~is_complete_event(), "rejected")
        .when(is_late, "late")
        .otherwise("accepted")
    )
    events_df = read_event_stream(spark, source, pace).withColumns(
        {"received_day": to_utc_date("received_at"), "outcome": outcome}
    )

    id_bucket = shiftright("event_id", _FILE_ID_BITS)
    valid_df = deduplicate_stream(events_df.where(is_complete_event())).repartition(
        "received_day", id_bucket
    )
    rejected_df = deduplicate_stream(events_df.where(~is_complete_event()))
    writers_by_table = {
        "landed_ratings": valid_df.writeStream.partitionBy("received_day"),
        "rejected_ratings": rejected_df.writeStream,
    }
    writers_by_checkpoint = {
        f"{output_path}/_progress/{name}": writer.format("parquet").option(
            "path", f"{output_path}/{name}"
        )
        for name, writer in writers_by_table.items()
    }
    run_streams(spark, writers_by_checkpoint, pace)
    output_dfs = (
        spark.read.schema(events_df.schema).parquet(f"{output_path}/{name}")
        for name in writers_by_table
    )
    return (
        DataFrame.unionByName(*output_dfs).select(events_df.columns).drop("received_at")
    )


def _latest_per_pair(events_df: DataFrame) -> DataFrame:
    latest_event = F.max(struct("rated_at", "event_id", "rating")).alias("latest")
    latest_df = events_df.groupBy("user_id", "movie_id").agg(
        latest_event, count("*").alias("n_events")
    )
    return latest_df.select(
        "user_id",
        "movie_id",
        "latest.rating",
        "latest.rated_at",
        "latest.event_id",
        "n_events",
    )


def stream_latest_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``latest_ratings``, by event time rather than arrival time."""
    output_path = resolve_output_folder(spark, output_dir, "stream_latest_ratings")
    updates_df = _latest_per_pair(
        deduplicate_stream(
            read_event_stream(spark, source, pace).where(is_complete_event())
        )
    )
    table = StoredTable(
        spark,
        f"{output_path}/latest_ratings",
        updates_df.schema,
        ["user_id", "movie_id"],
    )
    run_batches(
        updates_df, table.write, f"{output_path}/_progress/latest_ratings", pace
    )
    return table.read()


def stream_user_factors(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    model: ModelRef = SERVED_MODEL,
    reg: float = defaults.ALS_LAMBDA,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a factor vector per user into ``user_tastes``, holding a saved model's movie factors fixed.

    Each micro-batch recomputes the factors of the users it contains from their latest ratings in the stream.
    The result has one row per vector component.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_user_factors")
    factors = read_model(spark, source, model)
    # Duplicates cannot change which rating is the latest, so no deduplication state is needed here.
    updates_df = _latest_per_pair(
        read_event_stream(spark, source, pace).where(is_complete_event())
    )
    updates_df = updates_df.select("user_id", "movie_id", "rating")
    ratings_table = StoredTable(
        spark,
        f"{output_path}/taste_ratings",
        updates_df.schema,
        ["user_id", "movie_id"],
        "user_id",
    )
    schema = "user_id bigint, features array<double>, n_ratings bigint"
    user_factors_table = StoredTable(
        spark, f"{output_path}/user_tastes", schema, ["user_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings_table.write(batch_df, batch_id)
        user_ratings_df = ratings_table.read_matching(batch_df.select("user_id"))
        user_factors_table.write(
            fold_in_users(user_ratings_df, factors.movies, factors.rank, reg), batch_id
        )

    run_batches(updates_df, process_batch, f"{output_path}/_progress/user_tastes", pace)
    return coordinates(user_factors_table.read(), "features", "factor")
