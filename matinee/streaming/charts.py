"""Streaming jobs that track popular and trending movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    window,
)

from matinee import defaults
from matinee.functions.dates import to_utc_date
from matinee.operators.catalog import with_titles
from matinee.operators.ranking import top_per_group
from matinee.operators.ratings import count_entries_per_movie
from matinee.sources.collections import Source, read_collection
from matinee.sources.scratch import resolve_output_folder
from matinee.sources.tables import StoredTable, get_or_create_working_copy
from matinee.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_event_stream,
    run_batches,
)


def stream_popular_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``popular_movies``, the movies with more than ``threshold`` stored and streamed entries combined.

    ``popular_since`` is the arrival time of the event that took a movie over the threshold, or null if it was
    already popular. Events can arrive out of order, so ``movie_tallies`` retains each movie's earliest
    arrival times, up to the number needed to exceed the threshold.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_popular_movies")
    events_needed = greatest(threshold + 1 - col("n_stored"), lit(0)).cast("int")

    def select_popular_movies(df: DataFrame) -> DataFrame:
        popular_df = df.where(col("n_stored") + col("n_streamed") > threshold)
        return popular_df.withColumn(
            "popular_since", get("earliest", events_needed - 1)
        ).drop("earliest")

    initial_counts = count_entries_per_movie(
        read_collection(spark, source, "users")
    ).selectExpr(
        "movie_id",
        "n_entries AS n_stored",
        "0L AS n_streamed",
        "CAST(array() AS array<timestamp>) AS earliest",
    )
    counts_table = get_or_create_working_copy(
        initial_counts, f"{folder}/movie_tallies", ["movie_id"], "movie_id"
    )
    popular_table = get_or_create_working_copy(
        select_popular_movies(counts_table.read()),
        f"{folder}/popular_movies",
        ["movie_id"],
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        batch_counts = events.groupBy("movie_id").agg(
            lit(0).alias("n_stored"), count("*").alias("n_streamed")
        )
        first_events = top_per_group(
            events, ["movie_id"], ["received_at"], threshold + 1
        ).groupBy("movie_id")
        batch_stats = batch_counts.join(
            first_events.agg(collect_list("received_at").alias("earliest")), "movie_id"
        )
        movie_ids = events.select("movie_id")
        # At most two rows per movie: its running totals and this batch's totals.
        grouped_stats = (
            counts_table.read_matching(movie_ids)
            .unionByName(batch_stats)
            .groupBy("movie_id")
        )
        merged_stats = grouped_stats.agg(
            F.sum("n_stored").alias("n_stored"),
            F.sum("n_streamed").alias("n_streamed"),
            sort_array(flatten(collect_list("earliest"))).alias("earliest"),
        )
        counts_table.write(
            merged_stats.withColumn("earliest", F.slice("earliest", 1, events_needed)),
            batch_id,
        )
        popular_table.write(
            select_popular_movies(counts_table.read_matching(movie_ids)), batch_id
        )

    event_stream = (
        read_event_stream(spark, source, pace)
        .select("event_id", "movie_id", "received_at")
        .dropna()
    )
    run_batches(
        deduplicate_stream(event_stream),
        process_batch,
        f"{folder}/_progress/popular_movies",
        pace,
    )
    return popular_table.read()


def stream_trending_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    window_days: int = 7,
    length: int = defaults.LIST_LENGTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``trending_movies``, the most-rated movies in sliding windows that start at each UTC midnight.

    Windows use event time (``rated_at``), so late events update earlier rankings. Counts only increase, so
    reranking a window only needs its current top movies and those whose counts changed in the batch.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_trending_movies")
    movies = read_collection(spark, source, "movies")
    schema = "window_start date, rank int, movie_id bigint, title string, n_ratings bigint, mean_rating double"
    trending_table = StoredTable(
        spark,
        f"{folder}/trending_movies",
        schema,
        ["window_start", "rank"],
        "window_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = trending_table.read_matching(batch_df.select("window_start"))
        existing_df = existing_df.join(
            batch_df, ["window_start", "movie_id"], "left_anti"
        ).select(batch_df.columns)
        top_df = top_per_group(
            batch_df.union(existing_df),
            ["window_start"],
            [desc("n_ratings"), "movie_id"],
            length,
        )
        trending_table.write(with_titles(top_df, movies), batch_id)

    events = deduplicate_stream(
        read_event_stream(spark, source, pace).dropna(
            subset=["movie_id", "rating", "rated_at"]
        )
    )
    windowed_events = events.groupBy(
        window("rated_at", f"{window_days} days", "1 day"), "movie_id"
    )
    window_stats = windowed_events.agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    updates = window_stats.withColumn("window_start", to_utc_date("window.start")).drop(
        "window"
    )
    run_batches(updates, process_batch, f"{folder}/_progress/trending_movies", pace)
    return trending_table.read()
