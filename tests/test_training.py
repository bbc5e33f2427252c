"""Tests validating trained models against held-out ratings and a single-machine reference ALS implementation."""

import time
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from matinee.operators import least_squares
from matinee.operators.factors import FactorModel
from matinee.session import create_small_df
from tests import brute_force
from tests.brute_force import bucket, root_mean_square
from tests.compare import assert_rows, get_physical_plan
from tests.samples import timestamp_at, write_collections

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def stored(given):
    return brute_force.read_ratings(given)


@pytest.fixture(scope="module")
def independent_fit(stored):
    return brute_force.fit_als(filter_by_buckets(stored, range(80)), 10, 10, 0.1)


def filter_by_buckets(ratings, buckets):
    return [rating for rating in ratings if bucket(*rating[:2]) in buckets]


def expected_baseline_metrics(train, held_out):
    """Return n_train, n_scored, n_dropped and the RMSE of a baseline that predicts the training mean."""
    users, movies, ratings = zip(*train)
    users, movies, train_mean = set(users), set(movies), mean(ratings)
    residuals = [
        rating - train_mean
        for user, movie, rating in held_out
        if user in users and movie in movies
    ]
    return (
        len(train),
        len(residuals),
        len(held_out) - len(residuals),
        pytest.approx(root_mean_square(residuals)),
    )


def collect_vectors(factors_df):
    return {row[0]: np.array(row.features) for row in factors_df.collect()}


def explode_vectors(vectors, counts):
    return [
        (key, dim, value, counts[key])
        for key, x in vectors.items()
        for dim, value in enumerate(x.tolist(), 1)
    ]


def make_skewed_ratings():
    """Build skewed ratings: every user rates movies 0 to 2, and one in ten also rates a long-tail movie."""
    pairs = [
        (user, movie)
        for user in range(300)
        for movie in (0, 1, 2, 3 + user % 7)[: 3 if user % 10 else 4]
    ]
    return [
        (user, movie, float((user * user + movie) % 5 + 1)) for user, movie in pairs
    ]


@pytest.fixture
def scratch_tables(monkeypatch, tmp_path_factory):
    """Return a function that counts the test's scratch tables remaining on disk."""
    scratch_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "matinee.sources.scratch.shared_folder", lambda _: str(scratch_dir)
    )
    return lambda: len(list(scratch_dir.rglob("_SUCCESS")))


def test_two_stage_fold_in_matches_reference_for_skewed_user(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = np.random.default_rng(0)
    movie_factors = dict(enumerate(rng.normal(size=(500, 4))))
    ratings = [
        (i % 300 if i % 3 else 7, int(rng.integers(500)), float(rng.integers(6)))
        for i in range(9_000)
    ]
    rows = [(movie, vector.tolist()) for movie, vector in movie_factors.items()]
    movie_factors_df = create_small_df(
        spark, rows, "movie_id bigint, features array<double>"
    )
    user_factors_df = least_squares.fold_in_users(
        create_small_df(spark, ratings, RATINGS_SCHEMA), movie_factors_df, 4, 0.1
    )
    assert get_physical_plan(user_factors_df).count("MapInArrow") == 2
    assert_rows(
        user_factors_df.drop("n_ratings"),
        [
            (k, x.tolist())
            for k, x in brute_force.solve_side(ratings, movie_factors).items()
        ],
    )


@pytest.fixture
def flawless_incumbent(tmp_path):
    """Write collections whose saved model exactly predicts the only recent rating; the other is 336 hours older."""
    return write_collections(
        tmp_path / "data",
        users=[(1, None, None, None, [(2, 1)])],
        rating_events=[
            (1, 1, 2, 1, None, timestamp_at(0)),
            (2, 1, 2, 5, None, timestamp_at(336)),
        ],
        user_factors=[(1, "als_model", [0.5] * 10)],
        movie_factors=[(2, "als_model", [1.0] * 10)],
    )
