import logging
import re

import pytest
from pyspark.errors import AnalysisException

from matinee.operators.scripts import run_script, run_sql
from matinee.plans import profiling
from matinee.session import create_small_df
from matinee.sources.collections import read_collection
from tests.compare import assert_rows, get_physical_plan
from tests.samples import write_collections, write_rows


def test_run_sql_uses_supplied_tables_and_preserves_session_state(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    cached_df = (
        create_small_df(spark, [[0], [1], [2], [3]], "id bigint").orderBy("id").cache()
    )
    query = "WITH odd AS (SELECT * FROM numbers WHERE id % 2 = 1) SELECT id, '{x}' FROM odd ORDER BY id DESC -- end"
    try:
        assert [
            tuple(row)
            for row in run_sql(spark, query, {"numbers": cached_df}).collect()
        ] == [(3, "{x}"), (1, "{x}")]
        assert [view.viewName for view in spark.sql("SHOW VIEWS").collect()] == [
            "numbers"
        ]
        assert (
            spark.table("numbers").count()
            == spark.getActiveSession().table("numbers").count()
            == 1
        )
        assert cached_df.storageLevel.useMemory
    finally:
        spark.catalog.dropTempView("numbers")
        cached_df.unpersist()


def test_collection_can_be_queried_by_alias(spark, awkward):
    query = "SELECT count(*) FROM `my models`;"
    assert_rows(
        profiling.sql_over_tables(
            spark, awkward, query=query, tables={"my models": "saved_models"}
        ),
        [[4]],
    )


def test_sql_script_runs_mixed_statement_types_unmodified(spark, awkward):
    script = [
        "CREATE TEMP VIEW ranks AS SELECT model_rank FROM models",
        "DESCRIBE ranks",
        "EXPLAIN SELECT * FROM ranks",
        "/* first */ SELECT count(*) FROM ranks; -- done",
    ]
    results, tables = [], {"models": "saved_models"}
    profiling.run_sql_script(
        spark, awkward, statements=script, tables=tables, on_result=results.append
    )
    create_rows, describe_rows, explain_rows, count_rows = (
        result_df.collect() for result_df in results
    )
    assert (create_rows, describe_rows[0][:2], count_rows[0][0]) == (
        [],
        ("model_rank", "int"),
        4,
    )
    assert (
        "ReadSchema: struct<model_rank:int>" in explain_rows[0].plan
        and "Union" not in explain_rows[0].plan
    )


def test_failed_script_leaves_caller_views_unchanged(spark):
    spark.range(3).createGlobalTempView("theirs")
    views = [
        f"{view_type} VIEW {name}"
        for view_type in ("TEMP", "GLOBAL TEMP")
        for name in ("ours", "theirs")
    ]
    script = [f"CREATE OR REPLACE {view} AS SELECT 1" for view in views]
    try:
        with pytest.raises(AnalysisException, match="nowhere"):
            run_script(spark, [*script, "SELECT * FROM nowhere"], {})
        assert [
            view[:2] for view in spark.sql("SHOW VIEWS IN global_temp").collect()
        ] == [("global_temp", "theirs")]
        assert spark.table("global_temp.theirs").count() == 3
    finally:
        spark.catalog.dropGlobalTempView("theirs")


def test_language_report_salts_skewed_join_key(spark, tmp_path, as_if_large):
    source = write_collections(
        tmp_path,
        users=[
            (user_id, None, None, None, [(7, 5), (1_000 + user_id, 1)])
            for user_id in range(600)
        ],
        movies_full=[(7, None, None, None, None), (1_599, None, None, None, None)],
    )
    result_df = profiling.sql_over_tables(spark, source)
    assert re.search(
        r"ShuffledHashJoin \[movieid#\d+L, salt#", get_physical_plan(result_df)
    )
    assert_rows(result_df, [(None, 601, 2, 600, 3_001 / 601)])
    ctes = profiling.RATINGS_BY_LANGUAGE_QUERY.rpartition("\nSELECT")[0]
    key_counts_query = f"{ctes} SELECT count(*) AS n FROM salted_ratings GROUP BY movieid, salt ORDER BY n DESC"
    assert (
        profiling.sql_over_tables(spark, source, query=key_counts_query).first().n < 12
    )


def test_profiling_accepts_collection_name_and_logs_schema_and_previews(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "matinee")
    documents = [
        (movie_id, "T", None, "1", ("", None, True, None, None, 0, None))
        for movie_id in range(25)
    ]
    write_rows(tmp_path / "archive.parquet", "movies_full", documents)
    counts_df = profiling.profile_enriched_movies(
        spark, str(tmp_path), collection="archive"
    )
    assert_rows(counts_df, [(25, 0, 25, 25, 0, 0, 25, 0)])
    schema, nested_preview, flat_preview = caplog.messages
    assert "|-- tag_line: string" in schema
    assert len(nested_preview.splitlines()) == len(flat_preview.splitlines()) == 22
    assert "description" in nested_preview and "vote_average" in flat_preview


def test_audit_quarantines_records_once_per_failed_check(spark, tmp_path):
    source = write_collections(
        tmp_path,
        users=[
            (1, None, None, None, [(5, 3), (9, 6), (5, None)]),
            (2, None, None, None, []),
        ],
        movies=[(5, None, None), (6, None, None)],
        movies_id=[(5, "1"), (5, "01"), (None, "x")],
    )
    profiling.audit_collections(spark, source, output_dir=source)
    expected = [
        ("no_ratings", 2, None, None, None, None),
        ("off_scale", 1, 2, 9, 6, None),
        ("unknown_movie", 1, 2, 9, 6, None),
        ("null_field", 1, 3, 5, None, None),
        ("repeated_movie", 1, 3, 5, None, None),
        ("orphan_link", None, None, None, None, "x"),
        ("bad_external_id", None, None, None, None, "x"),
        ("several_links", None, None, 5, None, None),
        ("no_link", None, None, 6, None, None),
    ]
    assert_rows(read_collection(spark, source, "audit_quarantine"), expected)
