"""Movie descriptions: fetching and parsing the service's responses to build the enriched collection."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from matinee.functions.dates import parse_iso_date
from matinee.functions.strict_json import decode_literal, parse_object
from matinee.functions.text import parse_external_id, title_year, strip_outer_quotes
from matinee.operators.catalog import select_catalogue, non_empty_links
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import latest_per_key
from matinee.sources.schemas import DESCRIPTION_FIELDS

# Takes an external id and the connect and read timeouts in seconds; returns the response body or raises.
Resolver = Callable[[int, float, float], str]

FETCHED_SCHEMA = "tmdb_id bigint, payload string, error string, fetched_at timestamp"
TEXT_FIELDS = tuple(
    name for name, data_type in DESCRIPTION_FIELDS.items() if data_type == "string"
)

# Maps each description field to its JSON key in the response.
_RESPONSE_KEYS = {name: name for name in DESCRIPTION_FIELDS} | {"tag_line": "tagline"}
_RECENCY_COLUMNS = ("fetched_at", "fetch_id")


class FetchSettings(NamedTuple):
    """The resolver, timeouts, request concurrency and commit batch size for fetching descriptions."""

    resolver: Resolver
    timeouts: tuple[float, float]
    tasks: int | None
    calls_per_task: int
    ids_per_commit: int


def is_successful() -> Column:
    """Return whether a logged response has HTTP status 200. Never null."""
    return col("http_status").eqNullSafe(200)


def flatten(enriched: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each enriched document's description into top-level columns, leaving values unchanged."""
    movie_cols = [
        col("_id").alias("movie_id"),
        "title",
        "genres",
        col("tmdbid").alias("tmdb_id"),
    ]
    return enriched.select(
        *movie_cols,
        *extra_cols,
        *(f"description.{name}" for name in DESCRIPTION_FIELDS),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the typed ``description`` and a ``status``: ok, malformed, or missing if the request failed."""
    schema = ", ".join(
        f"{_RESPONSE_KEYS[name]} {data_type}"
        for name, data_type in DESCRIPTION_FIELDS.items()
    )
    parsed = responses.withColumn(
        "description", when(is_successful(), parse_object(col("payload"), schema))
    )
    is_parsed = col("description").isNotNull()
    renamed = struct(
        *(col("description")[key].alias(name) for name, key in _RESPONSE_KEYS.items())
    )
    status = (
        when(is_parsed, "ok").when(is_successful(), "malformed").otherwise("missing")
    )
    return parsed.withColumns(
        {"status": status, "description": when(is_parsed, renamed)}
    )


def latest_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response with HTTP status 200 for each external id."""
    return latest_per_key(
        responses.where(is_successful()), ["tmdb_id"], _RECENCY_COLUMNS
    )


def join_responses(
    df: DataFrame, external_id_col: str, responses: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``responses``, matching ``external_id_col``, parsed as a number, to ``tmdb_id``."""
    keyed = df.withColumn("number", parse_external_id(external_id_col))
    return join_dimension(
        keyed, responses.withColumnRenamed("tmdb_id", "number"), "number", how
    ).drop("number")


def deduplicate_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked movie with its lexicographically smallest external id as ``tmdbid``."""
    deduplicated = (
        non_empty_links(links)
        .groupBy(col("movie_id").alias("_id"))
        .agg(F.min("tmdb_id").alias("tmdbid"))
    )
    return movies.join(deduplicated, "_id")


def enrich_documents(
    linked: DataFrame, responses: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the matching response's ``description``, ``status`` and ``extra_cols`` to each `deduplicate_links` row.

    ``responses`` has one row per id, so each is parsed once however many movies share it.
    """
    parsed = parse_responses(responses).select(
        "tmdb_id", "description", "status", *extra_cols
    )
    return join_responses(linked, "tmdbid", parsed).fillna({"status": "missing"})


def refresh_documents(enriched: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return the documents that have a newer parsed response, updated with its description and fetch metadata."""
    update = struct(*_RECENCY_COLUMNS, "description").alias("update")
    matched = join_responses(
        enriched,
        "tmdbid",
        latest_successful_responses(parsed_responses).select("tmdb_id", update),
        "inner",
    )
    stale = matched.where(
        col("update").dropFields("description") > struct(*_RECENCY_COLUMNS)
    )
    return (
        stale.drop(*_RECENCY_COLUMNS, "description")
        .select("*", "update.*")
        .drop("update")
    )


def linked_tmdb_ids(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Return each valid numeric ``tmdb_id`` linked to a known movie, with its movie count as ``n_movies``."""
    valid_links = (
        non_empty_links(links)
        .withColumn("tmdb_id", parse_external_id("tmdb_id"))
        .dropna()
        .distinct()
    )
    matched_links = join_dimension(
        valid_links,
        select_catalogue(movies).select("movie_id"),
        "movie_id",
        "left_semi",
    )
    return matched_links.groupBy("tmdb_id").agg(count("*").alias("n_movies"))


def fetch_payloads(ids: DataFrame, settings: FetchSettings) -> DataFrame:
    """Call the resolver for each ``tmdb_id``, returning the body as ``payload`` or the exception type as ``error``.

    Every evaluation repeats the requests, so write the result before using it.
    """

    def fetch_one(external_id: int) -> dict:
        try:
            payload = pa.scalar(
                settings.resolver(external_id, *settings.timeouts), pa.string()
            ).as_py()
            return {"tmdb_id": external_id, "payload": payload}
        except Exception as error:
            # The message may include the URL and its API key, so record only the exception type.
            return {"tmdb_id": external_id, "error": type(error).__name__}

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"tmdb_id": pa.int64(), "payload": pa.string(), "error": pa.string()}
        )
        with ThreadPoolExecutor(settings.calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(fetch_one, batch["tmdb_id"].to_pylist())), schema
                )

    partitioned = ids.select("tmdb_id").repartition(
        settings.tasks or ids.sparkSession.sparkContext.defaultParallelism
    )
    responses = partitioned.mapInArrow(
        fetch_batches, "tmdb_id bigint, payload string, error string"
    )
    return responses.withColumn("fetched_at", current_timestamp())


def to_response_log(fetched: DataFrame) -> DataFrame:
    """Convert resolver results to the response log schema. ``fetch_id`` is null, as is a failure's ``http_status``."""
    status = when(isnotnull("payload"), 200).alias("http_status")
    return fetched.select(
        lit(None).cast("bigint").alias("fetch_id"),
        "tmdb_id",
        "fetched_at",
        status,
        "payload",
    )


def is_quoted() -> Column:
    """Return whether the strings in a document's description are still JSON-encoded. Never null."""
    language = col("description.original_language")
    return (language.startswith('"') | (language == "null")).eqNullSafe(True)


def unquote_descriptions(enriched: DataFrame) -> DataFrame:
    """JSON-decode the `TEXT_FIELDS` once in each document matching `is_quoted`, leaving everything else unchanged."""
    decoded = col("description")
    for name in TEXT_FIELDS:
        decoded = decoded.withField(name, decode_literal(col(f"description.{name}")))
    return enriched.withColumn(
        "description", when(is_quoted(), decoded).otherwise(col("description"))
    )


def parse_release_date() -> Column:
    """Parse an enriched document's release date, returning null unless it is a valid YYYY-MM-DD date."""
    return parse_iso_date(strip_outer_quotes(col("description.release_date")))


def release_dates(enriched: DataFrame) -> DataFrame:
    """Return each document's release date, its parse status, and the gap between release year and title year."""
    date_text = strip_outer_quotes(col("description.release_date"))
    parsed = enriched.select(
        col("_id").alias("movie_id"),
        (date_text.isNull() | date_text.isin("", "null")).alias("is_missing"),
        parse_release_date().alias("release_date"),
        title_year("title").alias("title_year"),
    )
    status = (
        when(col("is_missing"), "missing")
        .when(isnull("release_date"), "invalid")
        .otherwise("ok")
    )
    year_gap = year("release_date") - col("title_year")
    return parsed.select(
        "movie_id",
        status.alias("status"),
        "release_date",
        "title_year",
        year_gap.alias("year_gap"),
    )


def enrichment_stages(
    movies: DataFrame, links: DataFrame, responses: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return the enrichment ``stage`` each movie reached, its fetch count and its last successful fetch time."""
    fetches = responses.select(
        "fetch_id", "tmdb_id", when(is_successful(), col("fetched_at")).alias("success")
    )
    fetches = (
        fetches.distinct()
        .groupBy("tmdb_id")
        .agg(count("*").alias("n"), F.max("success").alias("success"))
    )
    parsed_links = (
        non_empty_links(links)
        .withColumn("tmdb_id", parse_external_id("tmdb_id"))
        .distinct()
    )
    progress = join_dimension(parsed_links, fetches, "tmdb_id", "left").groupBy(
        "movie_id"
    )
    progress = progress.agg(
        count("tmdb_id").alias("n_numbers"),
        F.sum("n").alias("n_fetches"),
        F.max("success").alias("last_success_at"),
    )
    # Referencing one small field doesn't change the result, but lets nested column pruning skip the text fields.
    has_description = (
        col("description.adult").eqNullSafe(True) | col("description").isNotNull()
    )
    stored = enriched.select(
        col("_id").alias("movie_id"), has_description.alias("stored")
    )
    stage = (
        when(isnull("n_numbers"), "no_link")
        .when(col("n_numbers") == 0, "bad_link")
        .when(isnull("n_fetches"), "never_fetched")
        .when(isnull("last_success_at"), "failed")
        .when(col("stored"), "stored")
        .otherwise("not_stored")
    )
    joined = (
        select_catalogue(movies)
        .join(progress, "movie_id", "left")
        .join(stored, "movie_id", "left")
    )
    return joined.select(
        "movie_id", stage.alias("stage"), "n_fetches", "last_success_at"
    ).fillna({"n_fetches": 0})
