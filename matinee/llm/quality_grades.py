"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed n-gram, so each text has a single score. Ordered thresholds convert that score
to grade probabilities:

    P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.llm.corpus import repartition_if_small, unique_column_name
from matinee.llm.fitting import abs_log_count_ratio, minimise, sigmoid
from matinee.llm.hashed_text import (
    N_FEATURES,
    NgramConfig,
    SparseRows,
    hashed_features,
    collect_labelled_sample,
)
from matinee.llm.keeping import load_or_fit_arrays
from matinee.llm.text_blocks import TextBlock, measure_texts
from matinee.reporting import log_metrics

_SCORE_COLUMNS = ("score", "expected_grade", "tail_probability")
# Use subword features: grades often depend on rare words, most of whose forms never appear in the training data.
_NGRAM_CONFIG = NgramConfig(characters=4, stems=(5, 7), ignore_style=True)
_MIN_THRESHOLD_GAP = 1e-6
_ITERATIONS = 30
_REFIT_FEATURE_COUNTS = (2**14, 2**12, 2**11)


class GradeModel(NamedTuple):
    """The ascending ``grades`` seen in training, the ascending ``thresholds`` between them and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    grade: str = "grade",
    max_rows: int = 6_000,
    penalty: float = 0.02,
) -> GradeModel:
    """Fit the model, with an L2 ``penalty``, to at most ``max_rows`` documents that have an integer ``grade``.

    Grades often depend on a few rare words, so the model is refitted on only its top features, with a lower penalty
    on those that had larger weights (the adaptive reweighting of Zou, 2006).

    If the training data has only one grade, the model always predicts it. With no ratings, it always predicts 0.
    """
    sample = collect_labelled_sample(docs, ratings, grade, max_rows, _NGRAM_CONFIG)
    grades, levels = np.unique(sample.labels, return_inverse=True)
    if len(grades) < 2:
        return GradeModel(
            grades if len(grades) else np.zeros(1, int),
            np.empty(0),
            np.zeros(N_FEATURES),
        )
    model = GradeModel(grades, *_fit_adaptively(sample.features, levels, penalty))
    log_metrics(
        "grade model",
        rows=len(levels),
        grades=grades.tolist(),
        thresholds=model.thresholds.tolist(),
    )
    return model


def load_or_train_grade_model(
    spark: SparkSession, folder: str | None, train: Callable[[], GradeModel]
) -> GradeModel:
    """Load the model from ``folder``. If there is none, ``train`` one and save it unless ``folder`` is None."""
    grades, *params = load_or_fit_arrays(
        spark,
        folder,
        "grade_model",
        train,
        recipe=f"{N_FEATURES} features of {_NGRAM_CONFIG}",
    )
    return GradeModel(grades.astype(int), *params)


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    *,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` to every document.

    The tail probability is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest grade seen in
    training. A document is kept if that is at least ``min_probability``. Each row is scored independently on its full
    text, so ids may be null or duplicated. Null and blank texts get the lowest grade and a null score.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grades = model.grades
    thresholds = model.thresholds
    min_level = (
        len(grades) - 1
        if min_grade is None
        else int(np.searchsorted(grades, min_grade))
    )

    def score_block(block: TextBlock) -> dict[str, np.ndarray]:
        is_blank = block.tally(block.words.owner) == 0
        scores = hashed_features(block, _NGRAM_CONFIG).dot(broadcast_weights.value)
        exceedance_probs = sigmoid(scores[:, None] - thresholds) * ~is_blank[:, None]
        tail_probs = np.column_stack(
            [np.ones(len(block)), exceedance_probs, np.zeros(len(block))]
        )
        expected_grades = grades[0] + (exceedance_probs * np.diff(grades)).sum(axis=1)
        return dict(
            zip(
                _SCORE_COLUMNS,
                (
                    np.ma.masked_array(scores, is_blank),
                    expected_grades,
                    tail_probs[:, min_level],
                ),
            )
        )

    scores_col = unique_column_name(docs, "measures")
    schema = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
    graded = repartition_if_small(docs).withColumn(
        scores_col, measure_texts(score_block, schema)
    )
    graded = graded.withColumns(
        {name: col(scores_col)[name] for name in _SCORE_COLUMNS}
    ).drop(scores_col)
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def _fit_adaptively(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    log_count_ratios = np.max(
        [
            abs_log_count_ratio(features, levels > level)
            for level in range(levels.max())
        ],
        axis=0,
    )
    thresholds, weights = _fit_cumulative_logit(
        features, levels, log_count_ratios, penalty
    )
    for num_features in _REFIT_FEATURE_COUNTS:
        feature_mask = (
            np.abs(weights)
            > np.partition(np.abs(weights), -num_features)[-num_features]
        )
        scale = np.sqrt(np.abs(weights) * log_count_ratios)
        thresholds, weights = _fit_cumulative_logit(
            features.only(feature_mask), levels, scale, penalty
        )
    return thresholds, weights


def _fit_cumulative_logit(
    features: SparseRows, levels: np.ndarray, scale: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. ``levels`` must cover 0, 1, ... without gaps."""
    num_thresholds = levels.max()

    def decode_thresholds(params: np.ndarray) -> np.ndarray:
        # Each threshold is the previous one plus a positive gap, which keeps them in ascending order.
        return np.cumsum(
            np.append(
                params[0],
                np.logaddexp(0, params[1:num_thresholds]) + _MIN_THRESHOLD_GAP,
            )
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.concatenate([[-np.inf], decode_thresholds(params), [np.inf]])
        scores = features.dot(scale * weights)
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
        width = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
        grad_upper = -sigmoid(-upper) - (1 - width) / width
        grad_lower = sigmoid(lower) + (1 - width) / width
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(params[1:num_thresholds])
        )
        grad_weights = penalty * weights - scale * features.weighted_sum(
            grad_upper + grad_lower
        )
        return loss + penalty / 2 * np.sum(weights**2), np.append(
            grad_gaps, grad_weights
        )

    best_params = minimise(
        objective, np.zeros(num_thresholds + N_FEATURES), _ITERATIONS
    )
    return decode_thresholds(best_params), scale * best_params[num_thresholds:]
