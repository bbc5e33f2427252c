"""Rating traffic aggregations that use bounded state per task, regardless of input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from matinee.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    to_utc_month,
    floor_to_units,
)
from matinee.operators.catalog import explode_by_genre
from matinee.operators.ratings import (
    deduplicate_events,
    entry_count,
    count_entries_per_movie,
    normalize_event_columns,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_raters(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and UTC month, plus an all-months rollup with a null month."""
    activity = normalize_event_columns(events).dropna(subset="user_id")
    activity = explode_by_genre(
        activity.select(
            "user_id", "movie_id", to_utc_month("received_at").alias("month_start")
        ),
        movies,
    )
    monthly_sketches = activity.groupBy("genre", "month_start").agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users")
    )
    grouped = monthly_sketches.groupingSets(
        [["genre", "month_start"], ["genre"]], "genre", "month_start"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("users")).alias("n_users"))


def compute_activity_metrics(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return entries per user, entries per movie and delay per event as (``measure``, ``value``) rows."""
    timestamped_events = deduplicate_events(
        events.dropna(subset="rated_at"), "rated_at", "received_at"
    )
    delay_seconds = floor_to_units(
        micros_between("rated_at", "received_at"), MICROS_PER_SECOND
    )
    per_user = users.select(
        lit("entries_per_user").alias("measure"), entry_count("movies").alias("value")
    )
    per_movie = count_entries_per_movie(users).select(
        lit("entries_per_movie"), "n_entries"
    )
    return per_user.union(per_movie).union(
        timestamped_events.select(lit("delay_seconds"), delay_seconds)
    )


def estimate_quantiles(metrics: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the exact row count and approximate ``quantile_value`` for each ``measure`` and percentile."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    summary = metrics.groupBy("measure").agg(
        count("*").alias("n_values"), estimates.alias("quantile_value")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "quantile_value")
    return summary.select("measure", "n_values", inline(pairs)).select(
        "measure", "pct", "n_values", "quantile_value"
    )


def find_heavy_hitters(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return ``key`` values that make up at least ``min_support`` of non-null rows, with their count and the total.

    The first pass finds all candidates using a bounded number of counters per task (Karp, Shenker and
    Papadimitriou, 2003). The second counts only the candidates, which avoids shuffling a count per distinct value.
    """
    values = df.select(key).dropna()
    candidates = values.freqItems([key], 1 / math.ceil(2 / min_support)).first()[0]
    candidate_keys = values.select(when(col(key).isin(candidates), col(key)).alias(key))
    counts = candidate_keys.groupBy(key).agg(count("*").alias("n_estimate"))
    # The collected list stays small: one row per candidate, plus one for all other values.
    collected = counts.agg(
        collect_list(struct("*")).alias("counts"), F.sum("n_estimate").alias("n_total")
    )
    totals = collected.select(inline("counts"), "n_total")
    return totals.where(
        col(key).isNotNull() & (col("n_estimate") / col("n_total") >= min_support)
    )
