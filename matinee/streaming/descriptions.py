"""Streaming job that refreshes the enriched collection from description service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.operators.descriptions import parse_responses, refresh_documents
from matinee.sources.collections import Source, read_collection
from matinee.sources.scratch import resolve_output_folder
from matinee.sources.tables import upsert, get_or_create_working_copy
from matinee.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_batches,
    read_collection_stream,
)


def stream_refresh_descriptions(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each enriched movie's description from the latest valid response for its external id.

    The working copy of ``movies_full`` records which response each description came from, so an older response
    never overwrites a newer one. Failed and malformed responses go to ``movie_payloads_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_refresh_descriptions")
    null_fetch_cols = {
        "fetched_at": lit(None).cast("timestamp"),
        "fetch_id": lit(None).cast("bigint"),
    }
    enriched_df = read_collection(spark, source, "movies_full").withColumns(
        null_fetch_cols
    )
    table = get_or_create_working_copy(
        enriched_df, f"{folder}/movies_full", ["_id"], "try_cast(tmdbid AS bigint)"
    )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "ok"
        invalid_df = responses.where(~is_valid).drop("description").distinct()
        upsert(
            invalid_df, f"{folder}/movie_payloads_quarantine", ["fetch_id"], batch_id
        )
        valid_df = responses.where(is_valid)
        table.write(
            refresh_documents(
                table.read_matching(valid_df.select("tmdb_id")), valid_df
            ),
            batch_id,
        )

    parsed_df = parse_responses(
        read_collection_stream(spark, source, "movie_payloads", pace)
    )
    run_batches(parsed_df, process_batch, f"{folder}/_progress/movies_full", pace)
    return table.read().select(
        col("_id").alias("movie_id"), "fetch_id", "description.*"
    )
