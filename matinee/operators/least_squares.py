"""Regularised least squares over the rating matrix, using joins and double-precision sums.

Each step reduces an id's ratings to a fixed number of sums. These support partial aggregation, so a
user or movie with many ratings does not cause task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.functions.batches import split_batches, to_list_array, to_matrix
from matinee.operators.factors import union_users_and_movies
from matinee.operators.joins import Salting, join_dimension
from matinee.operators.solvers import BlockedRatings
from matinee.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
# Each batch holds ids in ascending order and a matrix with a row for each entry.
KeyedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def _sum_by_id(batches: KeyedBatches) -> KeyedBatches:
    """Sum rows by id. The last id of each batch is buffered because it may continue in the next batch."""
    pending = None
    for ids, rows in batches:
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        ids = ids[starts]
        sums = np.add.reduceat(rows, starts)
        if pending and pending[0][0] == ids[0]:
            sums[0] += pending[1][0]
        elif pending:
            ids = np.concatenate([pending[0], ids])
            sums = np.concatenate([pending[1], sums])
        pending = ids[-1:], sums[-1:]
        yield ids[:-1], sums[:-1]
    if pending:
        yield pending


def solve_vectors(
    ratings: DataFrame, key: str, rank: int, reg: float, salting: Salting
) -> DataFrame:
    """Fit a least squares vector x for each ``key``, returned as ``features`` along with ``n_ratings``.

    Each input row holds the other side's vector in ``features``. The vector x minimises the sum of
    (rating - x . features)^2 plus ``reg`` * n_ratings * |x|^2 (Zhou et al., 2008).

    A row's outer product is several times larger than the row, so it is computed after the shuffle. A second shuffle,
    of the partial sums, is needed only if ``salting`` splits a hot key across several tasks.
    """
    if reg <= 0:
        raise ValueError(
            f"reg must be positive for the solution to be unique, got {reg}"
        )
    upper = np.triu_indices(rank)
    width = 1 + rank + len(upper[0])

    def sum_products(batches: Batches) -> KeyedBatches:
        def compute_products(batch: pa.RecordBatch) -> np.ndarray:
            x = to_matrix(batch["features"], rank).T.copy()
            rating = np.asarray(batch["rating"])
            return np.vstack(
                [np.ones(len(batch)), x * rating, x[upper[0]] * x[upper[1]]]
            ).T

        return _sum_by_id(
            (np.asarray(batch[key]), compute_products(batch))
            for batch in split_batches(batches, width)
        )

    def to_record_batches(totals: KeyedBatches) -> Batches:
        for ids, sums in totals:
            yield pa.record_batch(
                {key: ids, "sums": to_list_array(sums, np.full(len(ids), width))}
            )

    def merge_partial_sums(batches: Batches) -> KeyedBatches:
        return _sum_by_id(
            (np.asarray(batch[key]), to_matrix(batch["sums"], width))
            for batch in split_batches(batches, width)
        )

    def solve(totals: KeyedBatches) -> Batches:
        for ids, sums in totals:
            counts, rhs, products = np.split(sums, [1, 1 + rank], axis=1)
            gram = np.empty((len(ids), rank, rank))
            gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = products
            vectors = np.linalg.solve(
                gram + reg * counts[:, :, None] * np.eye(rank), rhs[:, :, None]
            )
            features = to_list_array(vectors, np.full(len(ids), rank))
            yield pa.record_batch(
                {
                    key: ids,
                    "n_ratings": counts[:, 0].astype(np.int64),
                    "features": features,
                }
            )

    schema = f"{key} bigint, n_ratings bigint, features array<double>"
    partitioned = salting.scatter(ratings).repartition(*salting.join_columns)
    partitioned = partitioned.select(
        col(key).cast("bigint"), "rating", "features"
    ).sortWithinPartitions(key)
    if not salting.has_hot_keys:
        return partitioned.mapInArrow(
            lambda batches: solve(sum_products(batches)), schema
        )
    partial_sums = partitioned.mapInArrow(
        lambda batches: to_record_batches(sum_products(batches)),
        f"{key} bigint, sums array<double>",
    )
    partial_sums = partial_sums.repartition(key).sortWithinPartitions(key)
    return partial_sums.mapInArrow(
        lambda batches: solve(merge_partial_sums(batches)), schema
    )


def fold_in_users(
    ratings: DataFrame, movie_vectors: DataFrame, rank: int, reg: float
) -> DataFrame:
    """Solve for each user's vector from their ratings of the movies in ``movie_vectors``."""
    triples = materialize(ratings.select("user_id", "movie_id", "rating"))
    with_features = join_dimension(triples, movie_vectors, "movie_id")
    return solve_vectors(
        with_features, "user_id", rank, reg, Salting(triples, "user_id")
    )


def fit_biases(ratings: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Fit ``expected_rating`` per user and movie: the global mean plus a bias shrunk towards zero by ``damping``.

    Each iteration updates the movie biases with the user biases fixed, and then the reverse.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    blocked = BlockedRatings(ratings)
    expected_rating = col("features")[0] + (blocked.mean or 0.0)
    biases = union_users_and_movies(*blocked.biases(iterations, damping))
    return biases.select(
        "side", "id", "n_ratings", expected_rating.alias("expected_rating")
    )
