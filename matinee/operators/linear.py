"""Linear algebra over a DataFrame of low-dimensional vectors. Only small aggregates are collected to the driver."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, count, posexplode, zip_with

from matinee.functions.batches import to_list_array, to_matrix
from matinee.functions.vectors import array_literal, mean_vector, weighted_sum


class LinearMap(NamedTuple):
    """Maps a vector x to ``x @ weights + intercepts``."""

    weights: np.ndarray
    intercepts: np.ndarray | float = 0.0

    def applied_to(self, vector_col: str) -> Column:
        """Apply the map to a vector column, which must not contain nulls."""
        weights, intercepts = self

        @arrow_udf("array<double>")
        def apply_linear_map(vectors: pa.Array) -> pa.Array:
            outputs = to_matrix(vectors, len(weights)) @ weights + intercepts
            return to_list_array(outputs, np.full(len(outputs), weights.shape[1]))

        return apply_linear_map(vector_col)


class RidgeFit(NamedTuple):
    """A fitted ridge model, the number of training examples, and the training RMSE of each output."""

    model: LinearMap
    n_train: int
    rmse: list[float]


def compute_gram_matrix(df: DataFrame, vector_col: str, size: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of the outer products x x' over all vectors x."""
    exploded = df.select(vector_col, posexplode(vector_col).alias("dim", "weight"))
    gram = np.zeros((size, size))
    for dim, sums in (
        exploded.groupBy("dim").agg(weighted_sum(vector_col, size, "weight")).collect()
    ):
        gram[dim] = sums
    return gram


def fit_ridge(
    examples: DataFrame, n_inputs: int, n_outputs: int, reg: float
) -> RidgeFit | None:
    """Fit a ridge regression from ``input`` to ``output``, minimizing squared error plus ``reg`` times squared weights.

    Intercepts are not regularized. Returns None if there are no examples.
    """
    size = n_inputs + n_outputs
    combined = examples.withColumn("joint", concat("input", "output"))
    n_train, means = combined.agg(count("*"), mean_vector("joint", size)).first()
    if not n_train:
        return None
    # Centring first removes the intercepts from the normal equations and avoids catastrophic cancellation.
    centred = zip_with(
        "joint", array_literal(means, "array<double>"), lambda value, mean: value - mean
    )
    gram = compute_gram_matrix(
        combined.select(centred.alias("centred")), "centred", size
    )
    weights = np.linalg.solve(
        gram[:n_inputs, :n_inputs] + reg * np.eye(n_inputs), gram[:n_inputs, n_inputs:]
    )
    model = LinearMap(weights, means[n_inputs:] - means[:n_inputs] @ weights)
    squared_errors = zip_with(
        "output",
        model.applied_to("input"),
        lambda y_true, y_pred: F.pow(y_true - y_pred, 2),
    )
    mse = (
        examples.select(squared_errors.alias("misses"))
        .agg(mean_vector("misses", n_outputs))
        .first()[0]
    )
    return RidgeFit(model, n_train, np.sqrt(mse).tolist())
