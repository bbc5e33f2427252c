"""Jobs that ingest documents and rating events into the collections, and export collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from matinee.operators import documents, inference
from matinee.operators.profiling import sizes
from matinee.operators.ranking import latest_per_key
from matinee.operators.ratings import (
    entries,
    normalize_event_columns,
    is_complete_event,
)
from matinee.session import create_small_df
from matinee.sources.collections import CollectionSource, Source, read_collection
from matinee.sources.scratch import materialize, resolve_output_folder
from matinee.sources.tables import deliver, upsert, get_or_create_working_copy


def _parse_and_quarantine_lines(
    spark: SparkSession, source: Source, folder: str
) -> DataFrame:
    """Parse the exported lines once and quarantine the invalid ones with their raw text and status."""
    is_invalid = col("status") != "ok"
    parsed = documents.parse_user_lines(read_collection(spark, source, "user_docs"))
    lines = materialize(parsed.withColumn("doc", when(is_invalid, col("doc"))))
    upsert(
        lines.where(is_invalid).drop(*documents.USER_FIELDS),
        f"{folder}/user_docs_quarantine",
        ["line_id"],
    )
    return lines


def scan_collection(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each exported JSON line against the users schema and summarise the valid documents.

    Writes valid documents, still nested, to ``scanned_users`` and invalid lines to
    ``user_docs_quarantine``. Pass a `CollectionSource` as ``source`` to set the file format or reader options.
    """
    folder = resolve_output_folder(spark, output_dir, "scan_collection")
    lines = _parse_and_quarantine_lines(spark, source, folder)
    deliver(
        lines.where(col("status") == "ok").drop("doc", "status"),
        f"{folder}/scanned_users",
    )
    return lines.select(
        "line_id", "status", col("_id").alias("user_id"), *documents.document_summary()
    )


def infer_collection_schema(
    spark: SparkSession,
    source: Source,
    *,
    max_fields: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count values by path and JSON type in the exported documents to reveal schema inconsistencies.

    Writes a schema covering all documents to ``merged_schema``, in Spark's JSON schema format. Raises an error
    if that schema would have more than ``max_fields`` fields.
    """
    profile = materialize(
        inference.profile_json_fields(
            read_collection(spark, source, "user_docs"), "doc"
        )
    )
    schema_df = create_small_df(
        spark,
        [[inference.infer_merged_schema(profile, max_fields).json()]],
        "schema_json string",
    )
    deliver(
        schema_df,
        f"{resolve_output_folder(spark, output_dir, 'infer_collection_schema')}/merged_schema",
    )
    return inference.count_types_by_path(profile)


def write_collection(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid export into a working copy of ``users``.

    Returns all users after the upsert, marked inserted, replaced or kept relative to ``source``. Lines
    that fail schema validation are written to ``user_docs_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "write_collection")
    users = read_collection(spark, source, "users")
    valid_docs = _parse_and_quarantine_lines(spark, source, folder).where(
        col("status") == "ok"
    )
    table = get_or_create_working_copy(users, f"{folder}/users", ["_id"])
    table.write(latest_per_key(valid_docs, ["_id"], ["exported_at", "line_id"]))

    existing = users.select("_id", lit("replaced").alias("outcome"))
    outcomes = (
        valid_docs.select("_id")
        .distinct()
        .join(existing, "_id", "left")
        .fillna({"outcome": "inserted"})
    )
    stored = table.read().select("_id", *documents.document_summary())
    with_outcome = stored.join(outcomes, "_id", "left").fillna({"outcome": "kept"})
    return with_outcome.select(
        col("_id").alias("user_id"), "outcome", *stored.columns[1:]
    )


def merge_ratings_into_users(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest rating event per user and movie into a working copy of ``users``.

    Returns all list entries after the merge, each with its source: event or stored. Unknown users are inserted
    as new documents. Events missing a user, movie or rating are written to ``rating_events_quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_ratings_into_users")
    events = normalize_event_columns(read_collection(spark, source, "rating_events"))
    upsert(
        events.where(~is_complete_event()).distinct(),
        f"{folder}/rating_events_quarantine",
        ["event_id"],
    )
    latest = materialize(documents.latest_ratings(events))
    table = get_or_create_working_copy(
        read_collection(spark, source, "users"), f"{folder}/users", ["_id"]
    )
    table.write(documents.upsert_ratings(table.read(), latest))

    upserted_keys = latest.select("user_id", "movie_id", lit("event").alias("source"))
    stored = entries(table.read()).drop("position")
    return stored.join(upserted_keys, ["user_id", "movie_id"], "left").fillna(
        {"source": "stored"}
    )


def export_collection(
    spark: SparkSession,
    source: Source,
    *,
    collection: str = "movies_full",
    target: CollectionSource | None = None,
) -> DataFrame:
    """Export a collection to another format or connector and return the document count in the target.

    Nested fields are preserved. Writes JSON lines to a new folder by default.
    """
    target = target or CollectionSource(
        resolve_output_folder(spark, None, "export_collection"), "json"
    )
    target.write(read_collection(spark, source, collection), collection)
    return sizes({collection: read_collection(spark, target, collection)})
