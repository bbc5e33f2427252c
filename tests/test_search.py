"""Tests comparing vector search with a brute-force reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from matinee import limits
from matinee.functions.matching import Matcher
from matinee.operators.search import find_top_matches
from matinee.session import create_small_df
from tests import brute_force
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import EXTREME_IDS

VECTOR_DIM = 3


def make_tied_vectors(rng, count):
    """Generate small-integer vectors with widely varying norms; about a third are identical and some are zero."""
    matrix = rng.integers(-3, 4, (count, VECTOR_DIM)) * rng.choice(
        [1, 1, 1, 4], (count, 1)
    )
    matrix[rng.random(count) < 0.33] = [2, 2, 1]
    matrix[rng.random(count) < 0.05] = 0
    return dict(
        zip(
            [*EXTREME_IDS, *rng.permutation(np.arange(1, count + 1)).tolist()],
            matrix.astype(float),
        )
    )


def make_exclusions(rng, source_ids, target_ids):
    ids = [*target_ids, 10**9]
    return {
        key: [
            None,
            *(ids[i] for i in rng.integers(len(ids), size=rng.choice([0, 3, 200]))),
        ]
        for key in source_ids
    }


def create_vectors_df(spark, id_col, vectors, exclusions=None):
    rows = [
        (vector_id, vector.tolist(), (exclusions or {}).get(vector_id))
        for vector_id, vector in vectors.items()
    ]
    return create_small_df(
        spark, rows, f"{id_col} bigint, features array<double>, excluded array<bigint>"
    )


def create_record_batch(id_col, vectors, exclusions):
    return pa.record_batch(
        {
            id_col: pa.array(vectors, pa.int64()),
            "shelf": pa.array([0] * len(vectors), pa.int32()),
            "features": pa.array(vectors.values(), pa.list_(pa.float64())),
            "excluded": pa.array(exclusions.values(), pa.list_(pa.int64())),
        }
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@for_all(
    seed=strategies.integers(0, 1_000),
    num_queries=strategies.sampled_from([1, 40, 1_100]),
    num_candidates=strategies.sampled_from([0, 1, 7, 300, 2_500]),
    count=strategies.sampled_from([1, 7, 100]),
)
def test_matcher_agrees_with_brute_force(seed, num_queries, num_candidates, count):
    rng = np.random.default_rng(seed)
    queries = make_tied_vectors(rng, num_queries)
    candidates = make_tied_vectors(rng, num_candidates)
    query_exclusions = make_exclusions(rng, queries, candidates)
    candidate_exclusions = make_exclusions(rng, candidates, queries)
    matcher = Matcher(
        pa.table(create_record_batch("candidate_id", candidates, candidate_exclusions)),
        VECTOR_DIM,
        count,
        None,
    )
    batches = matcher.matches(
        create_record_batch("query_id", queries, query_exclusions)
    )
    actual = [
        row
        for batch in batches
        for row in zip(*batch.drop_columns("shelf").to_pydict().values())
    ]
    expected = brute_force.top_matches(
        queries,
        candidates,
        count,
        lambda q, c: c not in query_exclusions[q] and q not in candidate_exclusions[c],
    )
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "room", [1, 4_000, 10**6], ids=["nothing", "the longest", "everything"]
)
def test_search_is_exact_regardless_of_broadcast_limit(
    spark, as_if_large, configure, room
):
    configure(limits.BROADCAST_ELEMENTS.setting, room)
    configure(limits.BLOCK_ELEMENTS.setting, 3_000)
    rng = np.random.default_rng(1)
    queries = make_tied_vectors(rng, 150)
    candidates = make_tied_vectors(rng, 400)
    query_exclusions = make_exclusions(rng, queries, candidates)
    candidate_exclusions = make_exclusions(rng, candidates, queries)
    query_exclusions[0] = sorted(candidates)[:-3]
    result_df = find_top_matches(
        create_vectors_df(spark, "asker", queries, query_exclusions),
        create_vectors_df(spark, "offer", candidates, candidate_exclusions),
        ("asker", "offer"),
        VECTOR_DIM,
        5,
    )
    expected = brute_force.top_matches(
        queries,
        candidates,
        5,
        lambda q, c: c not in query_exclusions[q] and q not in candidate_exclusions[c],
    )
    assert_rows(result_df, expected)


def test_approximate_search_reaches_target_recall_probing_few_cells(spark, reported):
    vectors = brute_force.normalize_vectors(
        dict(enumerate(np.random.default_rng(2).normal(size=(3_000, 6))))
    )
    input_dfs = create_vectors_df(
        spark, "asker", vectors, {key: [key] for key in vectors}
    ), create_vectors_df(spark, "offer", vectors)
    actual = to_sorted_rows(
        find_top_matches(*input_dfs, ("asker", "offer"), 6, 7, recall=0.9)
    )
    expected = brute_force.top_matches(vectors, vectors, 7, lambda q, c: q != c)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(vectors[q] @ vectors[c]) for q, _, c, score in actual
    )
    assert len(
        {(q, c) for q, _, c, _ in actual} & {(q, c) for q, _, c, _ in expected}
    ) >= 0.88 * len(expected)
    metrics = reported("approximate search")
    assert metrics["cells_per_query"] <= metrics["cells"] / 8


def test_approximate_search_returns_k_matches_per_query_at_low_recall(
    spark, as_if_large
):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(30, VECTOR_DIM))))
    input_dfs = create_vectors_df(spark, "asker", vectors), create_vectors_df(
        spark, "offer", vectors
    )
    actual = to_sorted_rows(
        find_top_matches(*input_dfs, ("asker", "offer"), VECTOR_DIM, 20, recall=0.01)
    )
    assert [row[:2] for row in actual] == [
        (key, rank) for key in vectors for rank in range(1, 21)
    ]
