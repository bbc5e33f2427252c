import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from matinee.llm.jobs import (
    check_quality_rules,
    grade_quality,
    pack_documents,
    shard_documents,
)
from matinee.llm.keeping import load_or_fit_arrays, load_or_build_table
from matinee.llm.neighbours import build_index, nearest_neighbours, search_index
from matinee.llm.tokens import TOKEN_DTYPE
from matinee.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import make_edge_case_documents


def never(*_):
    raise AssertionError("a finished result was computed again")


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def test_saved_arrays_round_trip_exactly(spark, tmp_path):
    arrays = [
        np.random.default_rng(0).normal(size=(3, 4)),
        np.empty(0),
        1 / 3,
        np.array([-(2**31), 7]),
    ]
    for fit in (lambda: arrays, never):
        loaded_arrays = load_or_fit_arrays(
            spark, str(tmp_path), "model", fit, recipe="any"
        )
        assert all(
            np.array_equal(*pair) for pair in zip(loaded_arrays, arrays, strict=True)
        )


def test_failed_build_is_not_reused(spark, tmp_path):
    output_dir, df = str(tmp_path), spark.range(4)
    with pytest.raises(PySparkException):
        load_or_build_table(
            spark,
            output_dir,
            "table",
            lambda: df.where(assert_true(col("id") < 3).isNull()),
            recipe="a",
        )
    assert_rows(
        load_or_build_table(spark, output_dir, "table", lambda: df, recipe="a"),
        collect_rows(df),
    )
    with pytest.raises(ValueError, match="another recipe"):
        load_or_build_table(spark, output_dir, "table", never, recipe="b")


@pytest.mark.parametrize("job", [check_quality_rules, grade_quality])
def test_saved_model_scores_corpus_without_labels(
    spark, odd_corpus, store, tmp_path, job
):
    model_dir = str(tmp_path / "models")
    expected = collect_rows(job(spark, odd_corpus))
    job(spark, odd_corpus, model_dir=model_dir)
    assert_rows(
        job(
            spark, store(documents=make_edge_case_documents(spark)), model_dir=model_dir
        ),
        expected,
    )


def test_saved_index_is_searchable_without_source_vectors(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(600, 8))
    vectors_df = create_small_df(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<float>"
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index_dir = str(tmp_path)
    built_index = build_index(vectors_df, index_dir)
    loaded_index = build_index(vectors_df.limit(0), index_dir)
    assert (
        loaded_index.tree.children == built_index.tree.children
        and loaded_index.entries.count() == len(matrix)
    )
    assert_rows(
        search_index(loaded_index, queries_df),
        collect_rows(nearest_neighbours(vectors_df, queries_df)),
    )


def test_written_sequences_match_manifest(spark, odd_corpus, tmp_path):
    sequences_dir = str(tmp_path / "sequences")
    manifest = pack_documents(spark, odd_corpus, sequences_dir=sequences_dir).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in spark.read.parquet(sequences_dir).collect()
    }
    assert sum(map(len, sequences.values())) == sum(chunk.length for chunk in manifest)
    for chunk in manifest:
        assert (
            zlib.crc32(
                sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
            )
            == chunk.ids_crc32
        )


def test_written_shards_contain_assigned_documents(spark, odd_corpus, tmp_path):
    shards_dir = str(tmp_path / "shards")
    assignments_df = shard_documents(
        spark, odd_corpus, shards=3, shards_dir=shards_dir
    ).select("doc_id", "text", "shard")
    assert_rows(
        spark.read.parquet(shards_dir).select(*assignments_df.columns),
        collect_rows(assignments_df),
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch
):
    def run_pipeline(corpus_dir, *stages):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second"], stages))
        )
        return corpus_pipeline.run(spark, corpus_dir, output_dir=str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_pipeline(
            odd_corpus,
            lambda _, docs_df, __: docs_df.where("doc_id IN (3, 4)"),
            raise_interrupted,
        )
    assert_rows(
        run_pipeline(
            odd_corpus, never, lambda _, docs_df, __: docs_df.select("doc_id")
        ),
        [(3,), (4,)],
    )
    with pytest.raises(ValueError, match="another recipe"):
        run_pipeline(empty_corpus, never, never)
