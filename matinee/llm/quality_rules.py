"""Quality rules: fixed thresholds on text statistics and on a calibrated n-gram logistic regression."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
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
from matinee.llm.text_blocks import TextBlock, split_bytes, measure_texts
from matinee.reporting import log_metrics

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

_FOLDS = 3
# Short n-grams are frequent enough to learn markup and noise patterns from a few labels.
_NGRAM_CONFIG = NgramConfig(characters=3)


class QualityModel(NamedTuple):
    """Logistic regression parameters, where ``P(good) = sigmoid(features @ weights + bias)``."""

    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 4_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Train the model on at most ``max_rows`` documents that ``labels`` marks as good (positive) or bad.

    Fits one logistic regression with L2 ``penalty`` per split of a 3-fold cross-validation and averages the models.
    Probabilities are calibrated on the out-of-fold scores with Platt scaling (Platt, 1999). With a single class or
    no labels, the model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = collect_labelled_sample(docs, labels, label, max_rows, _NGRAM_CONFIG)
    is_positive = sample.labels > 0
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    margins = np.zeros(len(is_positive))
    if is_positive.all() or not is_positive.any():
        return QualityModel(weights, _smoothed_log_odds(is_positive))
    for fold in range(_FOLDS):
        held_out = sample.text_hash % _FOLDS == fold
        model = _fit_logistic(
            sample.features.where(~held_out), is_positive[~held_out], penalty
        )
        margins[held_out] = (
            sample.features.where(held_out).dot(model.weights) + model.bias
        )
        weights += model.weights / _FOLDS
        bias += model.bias / _FOLDS
    slope, intercept = _calibrate(margins, is_positive)
    probability = sigmoid(slope * margins + intercept)
    log_metrics(
        "quality model",
        rows=len(is_positive),
        held_out_accuracy=float(np.mean((probability >= 0.5) == is_positive)),
        held_out_brier=float(np.mean((probability - is_positive) ** 2)),
    )
    return QualityModel(slope * weights, slope * bias + intercept)


def load_or_train_quality_model(
    spark: SparkSession, folder: str | None, train: Callable[[], QualityModel]
) -> QualityModel:
    """Load the model from ``folder``. If none exists, call ``train`` and save the result unless ``folder`` is None."""
    weights, bias = load_or_fit_arrays(
        spark,
        folder,
        "quality_model",
        train,
        recipe=f"{N_FEATURES} features of {_NGRAM_CONFIG}",
    )
    return QualityModel(weights, float(bias))


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the `STATISTICS`, ``quality_probability``, ``base_failed`` and ``kept`` columns to every document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    `SYMBOLS`, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated trigram. A document fails the base rules if it has too few words or too many repeated
    words. It is kept if it passes the base rules and its probability is at least ``min_probability``.

    Each row is scored independently on its full text, so ids may be null or duplicated. Null text is treated as empty.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def compute_metrics(block: TextBlock) -> dict[str, np.ndarray]:
        probability = sigmoid(
            hashed_features(block, _NGRAM_CONFIG).dot(broadcast_weights.value) + bias
        )
        return {**_compute_statistics(block), "quality_probability": probability}

    metrics_col = unique_column_name(docs, "measures")
    schema = (
        "".join(f"{name} long, " for name in STATISTICS) + "quality_probability double"
    )
    scored = repartition_if_small(docs).withColumn(
        metrics_col, measure_texts(compute_metrics, schema)
    )
    scored = scored.withColumns(
        {name: col(metrics_col)[name] for name in (*STATISTICS, "quality_probability")}
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passes_rules = ~base_failed & (col("quality_probability") >= min_probability)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_rules}).drop(
        metrics_col
    )


def _smoothed_log_odds(is_positive: np.ndarray) -> float:
    return float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)))


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the margins."""
    return (
        float(np.sum(np.logaddexp(0, margins) - targets * margins)),
        sigmoid(margins) - targets,
    )


def _fit_logistic(
    features: SparseRows, is_positive: np.ndarray, penalty: float
) -> QualityModel:
    scale = abs_log_count_ratio(features, is_positive)
    prior = _smoothed_log_odds(is_positive)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(
            features.dot(scale * params[1:]) + prior + params[0], is_positive
        )
        gradient = np.append(errors.sum(), scale * features.weighted_sum(errors))
        return loss + penalty / 2 * np.sum(params**2), gradient + penalty * params

    fitted_params = minimise(objective, np.zeros(1 + N_FEATURES))
    return QualityModel(scale * fitted_params[1:], prior + fitted_params[0])


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds. Fall back to the prior if the slope is not positive."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(params[0] * margins + params[1], targets)
        return loss, np.array([errors @ margins, errors.sum()])

    slope, intercept = minimise(
        objective, np.array([1.0, 0.0]), tolerance=1e-9
    ).tolist()
    return (slope, intercept) if slope > 0 else (0.0, _smoothed_log_odds(is_positive))


def _compute_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    is_char_start = (block.bytes & 0xC0) != 0x80
    return {
        "n_words": block.tally(block.words.owner),
        "word_chars": block.count_bytes(block.in_word & is_char_start),
        "n_symbols": block.count_bytes(
            np.logical_or.reduce([block.bytes == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(block),
        "n_repeat_words": _count_repeated_words(block),
    }


def _factorise(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes."""
    return np.asarray(pa.array(values).dictionary_encode().indices, np.int64)


def _count_duplicate_lines(block: TextBlock) -> np.ndarray:
    offsets = np.append(0, np.flatnonzero(block.bytes == ord("\n")) + 1)
    has_word = np.logical_or.reduceat(block.in_word, offsets[:-1])
    line_keys = np.sort(
        (
            block.owners(offsets[:-1]) * len(offsets)
            + _factorise(split_bytes(block.bytes, offsets))
        )[has_word]
    )
    return block.tally(line_keys[1:][line_keys[1:] == line_keys[:-1]] // len(offsets))


def _count_repeated_words(block: TextBlock) -> np.ndarray:
    text_indices, _, codes, vocab = block.words
    bigrams = _factorise(
        (text_indices[:-2] * len(vocab) + codes[:-2]) * len(vocab) + codes[1:-1]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = _factorise((bigrams * len(vocab) + codes[2:])[starts])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return block.tally(text_indices[is_repeated])
