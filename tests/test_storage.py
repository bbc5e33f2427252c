"""Tests for table storage, model persistence and the scratch directory, with simulated failures and corruption."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from matinee import limits
from matinee.operators.factors import FactorModel
from matinee.session import create_small_df
from matinee.sources import files, scratch, tables
from matinee.sources.collections import CollectionSource, read_collection
from matinee.sources.commits import CommitLog
from matinee.sources.models import CorruptModelError, ModelRegistry, ModelStore
from matinee.sources.tables import DuplicateKeyError, StoredTable
from tests.compare import assert_rows, get_physical_plan, to_sorted_rows

SCHEMA = "key bigint, value string"


def inject_failure(df, column):
    """Return a DataFrame that fails the Spark job when the given column is evaluated."""
    return df.repartition(2).withColumn(
        column, when(raise_error("stopped").isNull(), col(column))
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    stored_table.seed(create_small_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    return stored_table


@pytest.fixture
def model(spark):
    users = create_small_df(
        spark,
        [(2**40, [1.0, 0.0]), (-1, [0.0, 1.0])],
        "user_id bigint, features array<float>",
    )
    movies = create_small_df(
        spark,
        [(1, [2.0, 3.0]), (2, [5.0, 7.0])],
        "movie_id bigint, features array<float>",
    )
    return FactorModel(users, movies, 2)


def test_upsert_updates_and_inserts_idempotently(spark, table):
    snapshot_df = table.read()
    for _ in range(2):
        table.write(create_small_df(spark, [(2, None), (3, "c")], SCHEMA))
        assert_rows(table.read(), [(1, "a"), (2, None), (3, "c")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_rejects_batch_with_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError, match="'key': 3"):
        table.write(create_small_df(spark, [(3, "x"), (3, "y")], SCHEMA))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_failed_write_preserves_previous_version(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.write(inject_failure(create_small_df(spark, [(1, "x")], SCHEMA), "value"))
    assert_rows(StoredTable.find(spark, table.path).read(), [(1, "a"), (2, "b")])


def test_replayed_batch_is_not_appended_twice(spark, tmp_path):
    append_table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        append_table.write(create_small_df(spark, [(batch_id, "x")], SCHEMA), batch_id)
    assert_rows(append_table.read(), [(0, "x"), (1, "x")])


def test_compacts_small_writes_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    stored_table = tables.get_or_create_working_copy(
        spark.range(100).selectExpr("id AS key", "'old' AS value"),
        str(tmp_path),
        ["key"],
    )
    commit_log = CommitLog(spark, str(tmp_path))
    base_layer = commit_log.latest()["layers"][0]
    expected = dict.fromkeys(range(100), "old")
    for step in range(5):
        changes = {0: f"v{step}", 98 + step: f"v{step}"}
        stored_table.write(create_small_df(spark, changes.items(), SCHEMA))
        expected |= changes
    assert_rows(stored_table.read(), expected.items())
    assert len(commit_log.latest()["layers"]) <= 3
    assert commit_log.latest()["layers"][0] == base_layer


def test_file_scan_count_is_at_most_linear_in_layer_count(spark, table):
    for step in range(tables.MAX_LAYERS - 1):
        table.write(create_small_df(spark, [(1, f"v{step}")], SCHEMA))
    assert get_physical_plan(table.read()).count("FileScan") < 2 * tables.MAX_LAYERS
    assert_rows(table.read(), [(1, f"v{step}"), (2, "b")])


def test_lookup_prunes_non_matching_buckets(spark, tmp_path, configure):
    configure(limits.ROWS_PER_BUCKET.setting, 100)
    df = spark.range(1_000).selectExpr("id AS key", "'old' AS value")
    stored_table = tables.get_or_create_working_copy(
        df, str(tmp_path), ["key"], "key % 200"
    )
    stored_table.write(df.where("key < 300").withColumn("value", lit("new")))
    matched_df = stored_table.read_matching(spark.range(7, 8))
    assert_rows(
        matched_df, [(7, "new"), (207, "new"), (407, "old"), (607, "old"), (807, "old")]
    )
    assert len({Path(file).parent for file in matched_df.inputFiles()}) == 2
    assert (
        len({Path(file).parent for file in stored_table.read().inputFiles()}) == 10 + 3
    )
    assert stored_table.read_matching(spark.range(0)).isEmpty()
    assert StoredTable.find(spark, str(tmp_path)).read().count() == 1_000


def test_commit_log_finds_latest_version_for_any_commit_count(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(18):
        assert commit_log.version() == version
        commit_log.publish({}, after=version)


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.publish({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        commit_log.publish({"by": "second"}, after=0)
    assert commit_log.latest()["by"] == "first"


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "run [1] {a,b}"))
    commit_log.publish({}, after=0)
    assert commit_log.version() == 1


def test_stored_table_takes_precedence_over_exported_collection(spark, tmp_path):
    schema = "_id bigint, title string, genres string"
    create_small_df(spark, [(1, "old", None)], schema).write.parquet(
        str(tmp_path / "movies.parquet")
    )
    tables.deliver(
        create_small_df(spark, [(1, "new", None)], schema), str(tmp_path / "movies")
    )
    assert_rows(read_collection(spark, str(tmp_path), "movies"), [(1, "new", None)])


def test_collection_name_is_substituted_into_connector_options(spark, tmp_path):
    (tmp_path / "export-movies").write_text("7;Seven;A|B\n")
    source = CollectionSource(
        format="csv", options={"path": f"{tmp_path}/export-{{name}}", "sep": ";"}
    )
    assert_rows(read_collection(spark, source, "movies"), [(7, "Seven", "A|B")])


def test_model_round_trip_preserves_predictions_and_metadata(spark, tmp_path, model):
    ModelStore(spark, str(tmp_path)).save(model, {"note": 1})
    loaded = ModelStore(spark, str(tmp_path)).load()
    pairs_df = create_small_df(
        spark, [(2**40, 2), (-1, 1), (5, 1)], "user_id bigint, movie_id bigint"
    )
    assert_rows(
        loaded.model.predict(pairs_df), [(2**40, 2, 5.0), (-1, 1, 3.0), (5, 1, None)]
    )
    assert loaded.facts == {"note": 1}


def test_load_ignores_partially_saved_model(spark, tmp_path, model):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        store.save(
            FactorModel(model.users, inject_failure(model.movies, "features"), 2), {}
        )
    assert store.load() is None


@pytest.mark.parametrize("damaged", ["*/movies/*.parquet", "_commits/*.json"])
def test_truncated_files_raise_corrupt_model_error(spark, tmp_path, model, damaged):
    store = ModelStore(spark, str(tmp_path))
    store.save(model, {})
    for file in tmp_path.glob(damaged):
        file.write_bytes(file.read_bytes()[:20])
    with pytest.raises(CorruptModelError, match="cannot be read"):
        store.load()


def test_modified_factors_raise_corrupt_model_error(spark, tmp_path, model):
    store = ModelStore(spark, str(tmp_path))
    store.save(model, {})
    model.movies.limit(1).write.mode("append").parquet(
        str(next(tmp_path.glob("*/movies")))
    )
    with pytest.raises(CorruptModelError, match="movies .* differ"):
        store.load()


def test_registry_serves_only_promoted_model_and_supports_rollback(
    spark, tmp_path, model
):
    registry = ModelRegistry(spark, str(tmp_path))
    first_version = registry.add(model, {"number": 1})
    assert registry.in_service() is None
    registry.promote(first_version)
    registry.promote(registry.add(model, {"number": 2}))
    assert registry.in_service().facts == {"number": 2}
    registry.promote(first_version)
    assert registry.in_service().facts == {"number": 1}
    with pytest.raises(FileNotFoundError):
        registry.promote("never-saved")


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert scratch.shared_folder(spark).removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert to_sorted_rows(unscoped_df) == [(0,), (1,), (2,)]


def test_cluster_requires_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_text_file_round_trip_preserves_content(spark, tmp_path):
    text = json.dumps({"title": "Ünï 🎬"}, ensure_ascii=False)
    files.write_text_atomically(spark, str(tmp_path / "note"), text)
    assert files.read_text(spark, str(tmp_path / "note")) == text
