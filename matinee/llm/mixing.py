"""Sample a corpus to target weights using iterative proportional fitting, or raking (Deming and Stephan, 1940).

Documents are grouped into cells by source, language, topic or any other columns. Each value of each column has a
scaling factor, and a cell's sampling probability is the product of its factors, capped at 1. The factors are updated
one column at a time until the expected token counts match all target marginals.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matinee import limits
from matinee.llm.corpus import repartition_if_small, unique_column_name, text_or_empty
from matinee.llm.text_blocks import TextBlock, measure_texts
from matinee.operators.joins import join_dimension
from matinee.reporting import log_metrics
from matinee.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

Rates = TypeVar("Rates", np.ndarray, DataFrame)

_KEYWORD_BYTES = 6
_MAX_SWEEPS = 200
_BISECTIONS = 10
_ROUNDING_TOLERANCE = 1e-12
# Sentinel factor product, large enough that a cell stays fully sampled however the other factors change.
_EXHAUSTED = 1e100


class FixedShares(NamedTuple):
    """Target weights for specific column values, which may include None, plus one combined weight for all ``others``."""

    weights: Mapping[object, float]
    others: float = 0.0


class TemperedShares(NamedTuple):
    """Weights proportional to each value's token count raised to ``exponent``: 1 preserves the mix, 0 is uniform.

    A value with too few tokens for its share is fully sampled, and the shortfall is redistributed to the others.
    Every distinct value has its own weight, regardless of cardinality.
    """

    exponent: float = 0.7


class Margin(NamedTuple):
    """One column's marginal target: value index per cell, weight per value, and whether a shortfall is allowed."""

    values: np.ndarray
    weights: np.ndarray
    may_run_out: bool = False

    def sums(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.values, tokens, len(self.weights))

    def quotas(self, available: np.ndarray, total: float) -> np.ndarray:
        """Allocate ``total`` tokens across the column's values."""
        supply = self.sums(available)
        exhausted = supply == 0
        while not exhausted.all():
            quotas = np.where(
                exhausted,
                supply,
                self.weights
                * (total - supply[exhausted].sum())
                / self.weights[~exhausted].sum(),
            )
            if not self.may_run_out or (quotas <= supply).all():
                return quotas
            exhausted |= quotas > supply
        return supply


def with_words_and_topic(docs: DataFrame, *, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to documents that lack a token count or a topic label.

    Text is tokenized on ASCII whitespace. The topic is a hash bucket of the text's most frequent long word, with ties
    broken by word hash. A text without a long word has a null topic.
    """

    def compute_text_stats(block: TextBlock) -> dict[str, np.ndarray]:
        words = block.words
        doc_word_keys = ((words.owner << 32) | words.hashes())[
            words.size >= _KEYWORD_BYTES
        ]
        unique_keys, counts = np.unique(doc_word_keys, return_counts=True)
        top_keywords = np.zeros(len(block), np.int64)
        np.maximum.at(
            top_keywords,
            unique_keys >> 32,
            (counts << 32) | unique_keys.astype(np.uint32),
        )
        topic = np.ma.masked_array(
            top_keywords.astype(np.uint32) % topics, top_keywords == 0, np.int32
        )
        return {"n_tokens": block.tally(words.owner), "topic": topic}

    stats_col = unique_column_name(docs, "measures")
    with_stats = repartition_if_small(docs).withColumn(
        stats_col, measure_texts(compute_text_stats, "n_tokens long, topic int")
    )
    return with_stats.withColumns(
        {name: col(stats_col)[name] for name in ("n_tokens", "topic")}
    ).drop(stats_col)


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, FixedShares | TemperedShares],
    *,
    tokens: str = "n_tokens",
    keep: float = 0.7,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    In expectation, the selected ``tokens`` meet the ``targets`` of every column, each share within the relative
    ``tolerance``. They make up the fraction ``keep`` of all tokens, or as close to it as the targets allow without
    oversampling. Weights of values without tokens are redistributed to the others. Conflicting targets are met on a
    best-effort basis, with the last column fitted most closely, and the remaining error is logged.

    Null is treated as a regular value, and a null or negative token count as zero. Sampling uses a hash of the seed,
    id and text, so it is deterministic across retries and repartitioning, and duplicate rows are selected together.
    If the corpus has no tokens, every document is selected.
    """
    if not targets or not 0 < keep <= 1:
        raise ValueError(
            "need a target, and a share to keep that is over 0 and at most 1"
        )
    fixed_targets = [
        target for target in targets.values() if isinstance(target, FixedShares)
    ]
    if any(
        weight < 0
        for target in fixed_targets
        for weight in (target.others, *target.weights.values())
    ):
        raise ValueError("targets must not be negative")
    codes = {
        f"value_{index}": _encode_value(col(column), target)
        for index, (column, target) in enumerate(targets.items())
    }
    token_count = greatest(col(tokens).cast("long"), lit(0))
    totals = docs.groupBy(*(code.alias(name) for name, code in codes.items())).agg(
        F.sum(token_count).alias("tokens")
    )
    cells, metrics = materialize_with_metrics(
        totals.withColumn("cell", xxhash64(*codes)), cells=count("*")
    )

    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 11)
    keyed_docs = docs.select(
        xxhash64(*codes.values()).alias("cell"),
        sample_hash.alias("draw"),
        struct("*").alias("row"),
    )
    encoded_targets = dict(zip(codes, targets.values()))
    if metrics["cells"] * len(cells.columns) <= limits.BROADCAST_ELEMENTS.of(
        docs.sparkSession
    ):
        with_rates = keyed_docs.join(
            broadcast(_compute_rates_local(cells, encoded_targets, keep, tolerance)),
            "cell",
            "left",
        )
    else:
        with_rates = join_dimension(
            keyed_docs,
            _compute_rates_distributed(cells, encoded_targets, keep, tolerance),
            "cell",
            "left",
        )
    rate_col = unique_column_name(docs, "rate")
    output_columns = {
        "probability": col(rate_col),
        "selected": sample_hash / 2**53 < col(rate_col),
    }
    return (
        with_rates.select("row.*", col("rate").alias(rate_col))
        .withColumns(output_columns)
        .drop(rate_col)
    )


def _encode_value(value: Column, target: FixedShares | TemperedShares) -> Column:
    """Encode a value as its 1-based position in fixed shares (0 if unlisted), or its 64-bit hash for tempered shares."""
    if isinstance(target, TemperedShares):
        return xxhash64(value.isNull(), value)
    matches = array(*(value.eqNullSafe(key) for key in target.weights)).cast(
        "array<boolean>"
    )
    return array_position(matches, True)


def _named_weights(target: FixedShares) -> np.ndarray:
    return np.array([target.others, *target.weights.values()], float)


def _compute_rates_local(
    cells: DataFrame,
    targets: Mapping[str, FixedShares | TemperedShares],
    keep: float,
    tolerance: float,
) -> DataFrame:
    """Compute the sampling ``rate`` of each ``cell`` on the driver, when there are few enough cells to collect."""
    table = cells.toArrow().sort_by("cell")
    available = table["tokens"].to_numpy().astype(float)

    def build_margin(column: str, target: FixedShares | TemperedShares) -> Margin:
        codes, value_indices = np.unique(table[column].to_numpy(), return_inverse=True)
        if isinstance(target, FixedShares):
            return Margin(value_indices, _named_weights(target)[codes])
        return Margin(
            value_indices,
            np.bincount(value_indices, available) ** float(target.exponent),
            may_run_out=True,
        )

    rates = calibrate(
        available, [build_margin(*item) for item in targets.items()], keep, tolerance
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"].to_numpy(), "rate": rates})
    )


def calibrate(
    available: np.ndarray, margins: Sequence[Margin], keep: float, tolerance: float
) -> np.ndarray:
    """Return the sampling probability of each cell, given its ``available`` tokens."""
    value_masks = [
        (margin.weights > 0) | (margin.sums(available) == 0) for margin in margins
    ]
    allowed = np.all(
        [mask[margin.values] for mask, margin in zip(value_masks, margins)], axis=0
    )
    eligible_tokens = available * allowed
    if not eligible_tokens.any():
        return allowed.astype(float)

    def rescale(rates: np.ndarray) -> np.ndarray:
        return np.minimum(rates / max(1, rates[eligible_tokens > 0].max()), 1)

    rates, error = _search_feasible_rates(
        partial(_rake, eligible_tokens, margins),
        rescale,
        eligible_tokens.dot,
        keep * eligible_tokens.sum(),
        tolerance,
    )
    log_metrics(
        "mixing",
        cells=len(rates),
        share_kept=float(eligible_tokens @ rates / eligible_tokens.sum()),
        greatest_gap=error,
    )
    return rates * allowed


def _search_feasible_rates(
    rake: Callable[..., tuple[Rates, float]],
    rescale: Callable[[Rates], Rates],
    sum_expected_tokens: Callable[[Rates], float],
    target_total: float,
    tolerance: float,
) -> tuple[Rates, float]:
    """Return rates that meet the targets with as close to ``target_total`` tokens as feasible, and the remaining error."""
    initial_result = rake(target_total, tolerance, capped=True)
    if initial_result[1] <= tolerance:
        return initial_result

    # Uncapped raking, rescaled so that no rate exceeds 1, always gives a valid baseline. With the cap, small cells can
    # saturate while the others keep growing, so binary search for the largest total that still meets the targets.
    rates, error = rake(target_total, tolerance, capped=False)
    rates = rescale(rates)
    low = sum_expected_tokens(rates)
    high = target_total
    for _ in range(_BISECTIONS - 1):
        if low >= high:
            break
        mid = (low + high) / 2
        trial_rates, trial_error = rake(mid, tolerance, capped=True)
        if trial_error <= tolerance:
            rates, error, low = trial_rates, trial_error, mid
        else:
            high = mid
    return (rates, error) if error <= tolerance else initial_result


def _rake(
    available: np.ndarray,
    margins: Sequence[Margin],
    total: float,
    tolerance: float,
    *,
    capped: bool,
) -> tuple[np.ndarray, float]:
    """Fit rates that sample ``total`` tokens, and return them with the maximum relative error across marginals."""
    quotas = [margin.quotas(available, total) for margin in margins]
    max_rate = 1 if capped else np.inf
    products = np.ones(len(available))
    for margin, quota in zip(margins, quotas):
        products[capped & (quota >= margin.sums(available))[margin.values]] = _EXHAUSTED
    target_totals = np.concatenate(quotas)
    for _ in range(_MAX_SWEEPS):
        for margin, quota in zip(margins, quotas):
            expected_tokens = margin.sums(available * np.minimum(products, max_rate))
            factors = np.divide(
                quota,
                expected_tokens,
                out=np.ones(len(quota)),
                where=expected_tokens > 0,
            )
            products = np.minimum(products * factors[margin.values], _EXHAUSTED)
        rates = np.minimum(products, max_rate)
        fitted_totals = np.concatenate(
            [margin.sums(available * rates) for margin in margins]
        )
        error = float(
            np.max(
                np.abs(fitted_totals - target_totals)[target_totals > 0]
                / target_totals[target_totals > 0]
            )
        )
        if error <= tolerance:
            break
    return rates, error


def _compute_rates_distributed(
    cells: DataFrame,
    targets: Mapping[str, FixedShares | TemperedShares],
    keep: float,
    tolerance: float,
) -> DataFrame:
    """Compute the ``rate`` of each ``cell`` like `calibrate`, for any number of cells. Only aggregates are collected."""
    tokens = col("tokens")
    rate = col("rate")
    allowed = col("allowed").cast("double")
    cells = cells.withColumn("allowed", lit(True))
    for column, target in targets.items():
        value_flags = _marginal_totals(cells, column, target).select(
            column, ((col("weight") > 0) | (tokens == 0)).alias("wanted")
        )
        flagged_cells = join_dimension(
            cells, materialize(value_flags), column
        ).withColumn("allowed", col("allowed") & col("wanted"))
        cells = materialize(flagged_cells.drop("wanted"))
    masked_cells = cells.withColumn("tokens", tokens * allowed)
    num_cells, total_tokens = masked_cells.agg(count("*"), F.sum(tokens)).first()
    if not total_tokens:
        return masked_cells.select("cell", allowed.alias("rate"))

    def rescale(rates: DataFrame) -> DataFrame:
        max_rate = rates.where(tokens > 0).agg(F.max(rate)).first()[0]
        return rates.withColumn("rate", least(rate / max(1.0, max_rate), lit(1.0)))

    def sum_expected_tokens(rates: DataFrame) -> float:
        return rates.agg(F.sum(tokens * rate)).first()[0]

    rates, error = _search_feasible_rates(
        partial(_rake_distributed, masked_cells, targets),
        rescale,
        sum_expected_tokens,
        keep * total_tokens,
        tolerance,
    )
    log_metrics(
        "mixing",
        cells=num_cells,
        share_kept=sum_expected_tokens(rates) / total_tokens,
        greatest_gap=error,
    )
    return rates.select("cell", (rate * allowed).alias("rate"))


def _marginal_totals(
    cells: DataFrame, column: str, target: FixedShares | TemperedShares
) -> DataFrame:
    """Return the total ``tokens`` and target ``weight`` for each value of ``column``."""
    if isinstance(target, FixedShares):
        weight = lit(_named_weights(target).tolist())[col(column)]
    else:
        weight = F.pow("tokens", float(target.exponent))
    return (
        cells.groupBy(column)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )


def _compute_quotas(
    cells: DataFrame, column: str, target: FixedShares | TemperedShares, total: float
) -> DataFrame:
    """Return each value's ``quota`` of ``total`` tokens, flagged ``used_up`` if it requires all the value's tokens."""
    marginals = materialize(_marginal_totals(cells, column, target))
    tokens = col("tokens")
    weight = col("weight")
    tokens_per_weight, prev_num_exhausted = 0.0, None
    while True:
        exhausted = tokens <= weight * tokens_per_weight
        aggregates = (
            count_if(exhausted),
            F.sum(when(exhausted, tokens).otherwise(0)),
            F.sum(when(~exhausted, weight)),
        )
        num_exhausted, exhausted_tokens, remaining_weight = marginals.agg(
            *aggregates
        ).first()
        if num_exhausted == prev_num_exhausted or not remaining_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight, (total - exhausted_tokens) / remaining_weight
        )
        prev_num_exhausted = num_exhausted
        if isinstance(target, FixedShares):
            break
    quota = (
        weight * tokens_per_weight
        if isinstance(target, FixedShares)
        else least(weight * tokens_per_weight, tokens)
    )
    quota = when(tokens > 0, quota).otherwise(0.0)
    return marginals.select(
        column, quota.alias("quota"), (quota >= tokens).alias("used_up")
    )


def _rake_distributed(
    cells: DataFrame,
    targets: Mapping[str, FixedShares | TemperedShares],
    total: float,
    tolerance: float,
    *,
    capped: bool,
) -> tuple[DataFrame, float]:
    """Run `_rake` as aggregations and joins. Return the cells with their ``rate``, and the maximum relative error."""
    spark = cells.sparkSession
    product = col("product")
    quota = col("quota")
    expected_tokens = col("drawn")
    rate = least(product, lit(1.0)) if capped else product
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        quotas = {
            column: _compute_quotas(cells, column, target, total)
            for column, target in targets.items()
        }

        def compute_marginal(state: DataFrame, column: str) -> DataFrame:
            return (
                state.groupBy(column)
                .agg(F.sum(col("tokens") * rate).alias("drawn"))
                .join(quotas[column], column)
            )

        def apply_factor(
            state: DataFrame, column: str, values: DataFrame, factor: Column
        ) -> DataFrame:
            joined = join_dimension(
                state,
                materialize(
                    values.select(column, factor.otherwise(1.0).alias("factor"))
                ),
                column,
            )
            updated_product = least(product * col("factor"), lit(_EXHAUSTED))
            return materialize(
                joined.withColumn("product", updated_product).drop("factor")
            )

        state = cells.withColumn("product", lit(1.0))
        for column in targets if capped else ():
            state = apply_factor(
                state, column, quotas[column], when(col("used_up"), _EXHAUSTED)
            )
        for _ in range(_MAX_SWEEPS):
            state = state.withColumn("before", product)
            for column in targets:
                state = apply_factor(
                    state,
                    column,
                    compute_marginal(state, column),
                    when(expected_tokens > 0, quota / expected_tokens),
                )
            max_error_expr = F.max(try_divide(F.abs(expected_tokens - quota), quota))
            error = max(
                compute_marginal(state, column).agg(max_error_expr).first()[0]
                for column in targets
            )
            # Stop early once no product decreases and no rate increases, as further sweeps would give the same rates.
            has_changed = (product < col("before") * (1 - _ROUNDING_TOLERANCE)) | (
                rate > col("before") * (1 + _ROUNDING_TOLERANCE)
            )
            if error <= tolerance or state.where(has_changed).isEmpty():
                break
        state.withColumn("rate", rate).drop("product", "before").write.parquet(path)
    return spark.read.parquet(path), error
