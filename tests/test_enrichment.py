"""Tests for fetching and storing descriptions. The service, its responses and the API key are fake."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.plans import catalog, enrichment
from matinee.sources.collections import read_collection
from matinee.sources.resolvers import HttpResolver
from matinee.sources.tables import StoredTable
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import timestamp_at, write_collections, write_rows


def test_link_movies_accepts_integer_ids(spark, tmp_path):
    source = write_collections(tmp_path, movies=[(1, "One", "A"), (2, "Two", "B")])
    links = pa.table(
        {
            "movieId": pa.array([1, 2], pa.int32()),
            "tmdbId": pa.array([862, None], pa.int32()),
        }
    )
    pq.write_table(links, tmp_path / "movies_id.parquet" / "first.parquet")
    assert_rows(catalog.link_movies(spark, source), [(1, "One", "A", "862")])


def test_enrich_movies_is_idempotent(spark, awkward, tmp_path):
    first_run_rows = to_sorted_rows(
        enrichment.enrich_movies(spark, awkward, output_dir=str(tmp_path))
    )
    assert_rows(
        enrichment.enrich_movies(spark, awkward, output_dir=str(tmp_path)),
        first_run_rows,
    )
    stored_df = read_collection(spark, str(tmp_path), "movies_full")
    assert stored_df.schema == read_collection(spark, awkward, "movies_full").schema


def test_repair_updates_only_string_fields_of_quoted_descriptions(spark, tmp_path):
    quoted_row = (
        1,
        '"One"',
        "A",
        "5",
        ('"a\\tb"', "null", True, '"en"', '"cut', 3, 7.5),
    )
    plain_row = (2, "Two", None, None, ('"kept"', "null", False, "en", None, 0, 0.0))
    source = write_collections(
        tmp_path, movies_full=[quoted_row, plain_row, (3, None, None, None, None)]
    )
    enrichment.repair_quoted_descriptions(spark, source, output_dir=source)
    repaired_row = (1, '"One"', "A", "5", ("a\tb", None, True, "en", '"cut', 3, 7.5))
    assert_rows(
        read_collection(spark, source, "movies_full"),
        [repaired_row, plain_row, (3, None, None, None, None)],
    )


def test_fetches_each_missing_id_once_and_retries_only_failures_on_restart(
    spark, tmp_path
):
    links = [
        (1, "10"),
        (2, " 010 "),
        (2, "10"),
        (1, "20"),
        (1, "30"),
        (2, "40"),
        (9, "50"),
        (1, "n/a"),
        (2, "60"),
    ]
    payloads = [
        (1, 20, timestamp_at(0), 200, "old"),
        (2, 20, timestamp_at(1), 200, None),
        (3, 30, timestamp_at(0), 404, "gone"),
    ]
    movies = [(1, None, None), (2, None, None)]
    source = write_collections(
        tmp_path, movies=movies, movies_id=links, movie_payloads=payloads
    )

    def run(run_name, unavailable):
        call_log_path = tmp_path / run_name

        def resolver(external_id, connect_timeout, read_timeout):
            with call_log_path.open("a") as log:
                log.write(f"{external_id}\n")
            if external_id == unavailable:
                raise TimeoutError("no answer")
            return (
                None
                if external_id == 60
                else f"{run_name} {connect_timeout} {read_timeout}"
            )

        result_df = enrichment.resolve_descriptions(
            spark, source, resolver=resolver, read_timeout=2, output_dir=source
        )
        assert to_sorted_rows(result_df) == to_sorted_rows(result_df)
        return to_sorted_rows(result_df), sorted(
            map(int, call_log_path.read_text().split())
        )

    resolved_rows = [
        (10, 2, "fetched", "first 5.0 2"),
        (20, 1, "stored", "old"),
        (30, 1, "fetched", "first 5.0 2"),
    ]
    null_response_row = (60, 1, "failed", None)
    assert run("first", unavailable=40) == (
        [*resolved_rows, (40, 1, "failed", None), null_response_row],
        [10, 30, 40, 60],
    )
    assert run("second", unavailable=None) == (
        [*resolved_rows, (40, 1, "fetched", "second 5.0 2"), null_response_row],
        [40, 60],
    )


@pytest.fixture
def never_enriched(tmp_path):
    """Create a source with seven linked movies and no response log or enriched collection."""
    write_rows(tmp_path / "users.parquet", "users", [])
    write_rows(
        tmp_path / "movies.parquet",
        "movies",
        [(movie_id, None, None) for movie_id in range(7)],
    )
    write_rows(
        tmp_path / "movies_id.parquet",
        "movies_id",
        list(enumerate(["n/a", "1", "01", "3", "4", "5", "6"])),
    )
    return str(tmp_path)


def test_interrupted_initial_enrichment_resumes_with_only_remaining_ids(
    spark, never_enriched, tmp_path
):
    call_log_path = tmp_path / "calls"
    original_write = StoredTable.write

    def resolver(external_id, connect_timeout, read_timeout):
        with call_log_path.open("a") as log:
            log.write(f"{external_id}\n")
        return {5: "{cut", 6: None}.get(
            external_id, f'{{"overview": "About {external_id}"}}'
        )

    def write_then_fail(table, df):
        original_write(table, df)
        raise OSError("stopped")

    def run():
        options = {
            "resolver": resolver,
            "ids_per_commit": 2,
            "output_dir": never_enriched,
        }
        return enrichment.fetch_and_enrich_movies(spark, never_enriched, **options)

    with patch.object(StoredTable, "write", write_then_fail), pytest.raises(OSError):
        run()
    assert sorted(call_log_path.read_text().split()) == ["1", "3"]
    assert_rows(
        run().select("movie_id", "source"),
        enumerate(["bad_link", *["fetched"] * 5, "failed"]),
    )
    assert sorted(call_log_path.read_text().split()) == ["1", "3", "4", "5", "6"]
    overviews_df = read_collection(spark, never_enriched, "movies_full").select(
        "_id", "description.overview"
    )
    assert_rows(
        overviews_df,
        enumerate([None, "About 1", "About 1", "About 3", "About 4", None, None]),
    )


def test_fetched_responses_are_available_to_downstream_enrichment_jobs(
    spark, never_enriched
):
    options = {
        "resolver": lambda external_id, *_: (
            '{"vote_count": 9}' if external_id < 6 else None
        ),
        "output_dir": never_enriched,
    }
    enrichment.resolve_descriptions(spark, never_enriched, **options)
    enriched_df = enrichment.enrich_movies(
        spark, never_enriched, output_dir=never_enriched
    )
    assert_rows(
        enriched_df.select("status", "vote_count"),
        [("ok", 9)] * 5 + [("missing", None)] * 2,
    )
    stages_df = enrichment.enrichment_coverage(spark, never_enriched).select(
        "movie_id", "stage"
    )
    assert_rows(stages_df, enumerate(["bad_link", *["stored"] * 5, "failed"]))


def test_http_resolver_applies_both_timeouts_and_does_not_leak_api_key():
    resolver = HttpResolver("https://descriptions.invalid/movie/{id}?key=made-up")
    with patch("matinee.sources.resolvers.HTTPSConnection") as mock_connection_cls:
        connection = mock_connection_cls.return_value
        response = connection.getresponse.return_value
        response.status, response.read.return_value = 200, "é".encode()
        response.headers.get_content_charset.return_value = "utf-8"
        assert resolver(42, 1.5, 2.5) == "é"
        mock_connection_cls.assert_called_once_with("descriptions.invalid", timeout=1.5)
        connection.sock.settimeout.assert_called_once_with(2.5)
        connection.request.assert_called_once_with("GET", "/movie/42?key=made-up")

        response.status = 429
        with pytest.raises(OSError, match="429") as exc_info:
            resolver(42, 1.5, 2.5)
    assert "made-up" not in f"{exc_info.value} {resolver}"
    assert connection.close.call_count == 2
