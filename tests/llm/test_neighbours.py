from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.llm.jobs import search_embeddings
from matinee.llm.kmeans_tree import build_tree
from matinee.llm.neighbours import nearest_neighbours
from matinee.session import create_small_df
from tests.compare import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def create_embeddings_df(spark, matrix):
    return create_small_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)


def validate_and_compute_recall(result, matrix, k=20):
    """Validate each query's ranks, scores and ordering, and return recall@k against an exact search."""
    matrix = matrix.astype(float)
    rows_by_query = defaultdict(list)
    for row in result.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(matrix), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(np.intersect1d(ids, np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(rows_by_query)


def test_recall_on_generated_embeddings(spark, given):
    matrix = np.array(
        pq.read_table(f"{given}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result = search_embeddings(spark, given)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert validate_and_compute_recall(result, matrix) >= 0.9


@pytest.mark.parametrize(("separation", "most_visited"), [(0, 0.8), (4, 0.2)])
def test_leaf_visits_adapt_to_cluster_separation(
    spark, reported, separation, most_visited
):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(8000, 16))
        + separation * rng.normal(size=(40, 16))[rng.integers(40, size=8000)]
    )
    matrix = (matrix * rng.uniform(0.5, 2, (8000, 1))).astype(np.float32)
    vectors = create_embeddings_df(spark, matrix)
    options = {
        "sample_numbers": 16 * 3000,
        "block_numbers": 16 * 700,
        "calibration_queries": 100,
    }
    result = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), **options)
    assert validate_and_compute_recall(result, matrix) >= 0.93
    assert (
        reported("tree search")["visits"]
        < most_visited * reported("tree search")["leaves"]
    )


def test_splits_large_duplicate_group_and_breaks_ties_by_lowest_id(spark):
    matrix = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = create_embeddings_df(spark, matrix)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), recall=1, block_numbers=24 * 100
    )
    assert validate_and_compute_recall(result, matrix) == 1


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (2, [-4.0, 0.0]),
        (2**62, [2.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = create_small_df(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDINGS_SCHEMA,
    )
    df = df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("vector", "leaf", "score", "rank", "query_id")
        ),
    )
    expected = [
        (1, 1, 2**62, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 1, -3.0),
        (2, 2, 2**62, -4.0),
    ]
    assert_rows(
        nearest_neighbours(df, df), [*expected, (2**62, 1, 1, 2.0), (2**62, 2, 2, -4.0)]
    )


@pytest.mark.parametrize(("vectors", "queries"), [(0, 0), (3, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors, queries):
    result = nearest_neighbours(
        create_embeddings_df(spark, np.ones((vectors, 2))),
        create_embeddings_df(spark, np.ones((queries, 2))),
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and not result.collect()
    )


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(2).normal(size=(2000, 4))
    tree = build_tree(sample, branching=4, leaf_size=20)
    assert sorted(tree.best_bins(sample[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
