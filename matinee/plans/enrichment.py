"""Jobs that fetch, parse, store and repair movie descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from matinee import defaults
from matinee.functions.text import parse_external_id
from matinee.operators import descriptions
from matinee.operators.catalog import linked_movies
from matinee.operators.ranking import number_rows
from matinee.operators.ratings import count_entries_per_movie
from matinee.sources.collections import (
    Source,
    resolve_source,
    read_collection,
    read_if_present,
    read_links,
)
from matinee.sources.scratch import materialize, resolve_output_folder
from matinee.sources.tables import StoredTable, get_or_create_working_copy

_FETCHED_PAYLOADS_TABLE = "fetched_payloads"


def _read_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read the response log and union it with any resolver responses stored in the same location."""
    logged = read_if_present(spark, source, "movie_payloads")
    location = resolve_source(source).location
    fetched = location and StoredTable.find(
        spark, f"{location}/{_FETCHED_PAYLOADS_TABLE}"
    )
    return (
        logged.unionByName(descriptions.to_response_log(fetched.read()))
        if fetched
        else logged
    )


def _upsert_and_read_back(
    enriched: DataFrame, existing: DataFrame, folder: str, status_col: str
) -> DataFrame:
    """Upsert documents into a working copy of ``existing`` and return the flattened table.

    ``status_col`` comes from ``enriched`` and defaults to ``kept`` for rows that were not upserted.
    """
    enriched = materialize(enriched)
    table = get_or_create_working_copy(existing, f"{folder}/movies_full", ["_id"])
    table.write(enriched)
    with_status = (
        table.read()
        .join(enriched.select("_id", status_col), "_id", "left")
        .fillna({status_col: "kept"})
    )
    return descriptions.flatten(with_status, status_col)


def _with_payloads(
    ids: DataFrame,
    responses: DataFrame,
    folder: str,
    settings: descriptions.FetchSettings,
) -> DataFrame:
    """Add ``payload`` and its ``source`` to each distinct ``tmdb_id``, fetching any payloads not yet stored."""
    logged = responses.where(descriptions.is_successful()).dropna(subset="payload")
    fetched = StoredTable(
        ids.sparkSession,
        f"{folder}/{_FETCHED_PAYLOADS_TABLE}",
        descriptions.FETCHED_SCHEMA,
        ["tmdb_id"],
    )
    resolved_ids = logged.select("tmdb_id").union(
        fetched.read().dropna(subset="payload").select("tmdb_id")
    )
    missing_ids, n_missing = number_rows(
        ids.join(resolved_ids.distinct(), "tmdb_id", "left_anti"), ["tmdb_id"], "turn"
    )
    for batch_start in range(1, n_missing + 1, settings.ids_per_commit):
        batch = missing_ids.where(
            col("turn").between(batch_start, batch_start + settings.ids_per_commit - 1)
        )
        fetched.write(descriptions.fetch_payloads(batch, settings))

    stored = descriptions.latest_successful_responses(logged).select(
        "tmdb_id", col("payload").alias("stored")
    )
    joined = ids.join(stored, "tmdb_id", "left").join(fetched.read(), "tmdb_id", "left")
    source_col = (
        when(isnotnull("stored"), "stored")
        .when(isnotnull("payload"), "fetched")
        .otherwise("failed")
    )
    return joined.select(
        *ids.columns,
        source_col.alias("source"),
        coalesce("stored", "payload").alias("payload"),
    )


def lookup_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each link of a known movie to the latest successful raw response for its external id."""
    linked = linked_movies(
        read_collection(spark, source, "movies"), read_links(spark, source)
    )
    responses = descriptions.latest_successful_responses(_read_responses(spark, source))
    payloads = responses.select("tmdb_id", "fetch_id", "payload")
    return descriptions.join_responses(
        linked.select("movie_id", "tmdb_id"), "tmdb_id", payloads
    )


def parse_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each logged response into the seven typed description fields, or mark it missing or malformed."""
    responses = (
        read_collection(spark, source, "movie_payloads").drop("fetched_at").distinct()
    )
    return descriptions.parse_responses(responses).select(
        "fetch_id", "tmdb_id", "status", "description.*"
    )


def enrich_movies(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert every linked movie, with its parsed description, into a working copy of ``movies_full``.

    Returns the flattened collection after the upsert. A movie's status is ok, missing or malformed based on
    its latest successful response, or kept if it has no link and its existing document is unchanged.
    """
    linked = descriptions.deduplicate_links(
        read_collection(spark, source, "movies"), read_links(spark, source)
    )
    enriched = descriptions.enrich_documents(
        linked, descriptions.latest_successful_responses(_read_responses(spark, source))
    )
    folder = resolve_output_folder(spark, output_dir, "enrich_movies")
    return _upsert_and_read_back(
        enriched, read_if_present(spark, source, "movies_full"), folder, "status"
    )


def resolve_descriptions(
    spark: SparkSession,
    source: Source,
    *,
    resolver: descriptions.Resolver,
    connect_timeout: float = defaults.TIMEOUT_SECONDS,
    read_timeout: float = defaults.TIMEOUT_SECONDS,
    tasks: int | None = None,
    calls_per_task: int = defaults.CALLS_PER_TASK,
    ids_per_commit: int = defaults.IDS_PER_COMMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Call ``resolver`` once for each linked external id that has no payload yet.

    Returns each id with its payload and source: stored, fetched, or failed if there is no payload. Responses are
    committed to ``fetched_payloads`` in batches of ``ids_per_commit``, so a restart fetches only the missing payloads.
    If ``output_dir`` is the collections' location, the other enrichment jobs also read these responses. Concurrent
    requests to the service are limited to ``tasks`` times ``calls_per_task``.
    """
    movies = read_collection(spark, source, "movies")
    ids = materialize(descriptions.linked_tmdb_ids(movies, read_links(spark, source)))
    settings = descriptions.FetchSettings(
        resolver, (connect_timeout, read_timeout), tasks, calls_per_task, ids_per_commit
    )
    folder = resolve_output_folder(spark, output_dir, "resolve_descriptions")
    return _with_payloads(
        ids, read_if_present(spark, source, "movie_payloads"), folder, settings
    )


def fetch_and_enrich_movies(
    spark: SparkSession,
    source: Source,
    *,
    resolver: descriptions.Resolver,
    connect_timeout: float = defaults.TIMEOUT_SECONDS,
    read_timeout: float = defaults.TIMEOUT_SECONDS,
    tasks: int | None = None,
    calls_per_task: int = defaults.CALLS_PER_TASK,
    ids_per_commit: int = defaults.IDS_PER_COMMIT,
    output_dir: str | None = None,
) -> DataFrame:
    """Link the movies, fetch the descriptions not yet stored, and upsert them into a working copy of ``movies_full``.

    Fetching works as in `resolve_descriptions`. Neither the response log nor the enriched collection has to exist
    yet. Returns the flattened collection after the upsert, with each movie's source: stored, fetched, failed,
    bad_link if its external id is not numeric, or kept if it has no link. A malformed payload yields no description.
    """
    linked = materialize(
        descriptions.deduplicate_links(
            read_collection(spark, source, "movies"), read_links(spark, source)
        )
    )
    ids = (
        linked.select(parse_external_id("tmdbid").alias("tmdb_id")).dropna().distinct()
    )
    settings = descriptions.FetchSettings(
        resolver, (connect_timeout, read_timeout), tasks, calls_per_task, ids_per_commit
    )
    folder = resolve_output_folder(spark, output_dir, "fetch_and_enrich_movies")
    payloads = _with_payloads(
        ids, read_if_present(spark, source, "movie_payloads"), folder, settings
    )
    enriched = descriptions.enrich_documents(
        linked, payloads.withColumn("http_status", lit(200)), "source"
    )
    existing = read_if_present(spark, source, "movies_full")
    return _upsert_and_read_back(
        enriched.fillna({"source": "bad_link"}), existing, folder, "source"
    )


def repair_quoted_descriptions(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Decode JSON-encoded description strings in a working copy of ``movies_full``.

    Only the affected documents are written. Returns the four text fields of every movie after the repair.
    """
    enriched = read_collection(spark, source, "movies_full")
    quoted = enriched.where(descriptions.is_quoted())
    folder = resolve_output_folder(spark, output_dir, "repair_quoted_descriptions")
    table = get_or_create_working_copy(enriched, f"{folder}/movies_full", ["_id"])
    table.write(descriptions.unquote_descriptions(quoted))
    flagged = table.read().join(
        quoted.select("_id", lit(True).alias("was_quoted")), "_id", "left"
    )
    return descriptions.flatten(
        flagged.fillna({"was_quoted": False}), "was_quoted"
    ).select("movie_id", "was_quoted", *descriptions.TEXT_FIELDS)


def enrichment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each movie's enrichment stage and rating entry count, to help prioritise coverage gaps."""
    stages = descriptions.enrichment_stages(
        read_collection(spark, source, "movies"),
        read_links(spark, source),
        _read_responses(spark, source),
        read_if_present(spark, source, "movies_full"),
    )
    entry_counts = count_entries_per_movie(read_collection(spark, source, "users"))
    return stages.join(entry_counts, "movie_id", "left").fillna({"n_entries": 0})
