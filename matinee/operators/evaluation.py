"""Rating prediction and ranking metrics for model evaluation."""

import math
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_repeat,
    array_size,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log2,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from matinee import defaults
from matinee.functions.dates import to_utc_month
from matinee.functions.vectors import (
    rounded_sort_key,
    array_literal,
    dot,
    is_valid_vector,
)
from matinee.operators.factors import (
    FactorModel,
    normalize_factor_ids,
    lookup_users_and_movies,
    join_document_ratings,
)
from matinee.operators.joins import join_dimension
from matinee.operators.ratings import extract_ratings
from matinee.operators.segments import DEMOGRAPHICS, SEGMENT_COLUMNS, explode_segments
from matinee.sources.scratch import materialize

_ERROR_SUMS = ("n_scored", "n_dropped", "squared", "absolute")


class HoldoutMetrics(NamedTuple):
    """Holdout error of a model and of a baseline that predicts the training mean."""

    n_train: int
    n_scored: int
    n_dropped: int
    rmse: float | None
    baseline_rmse: float | None


def prediction_error(prediction: Column | None = None) -> Column:
    """Return ``rating`` minus the prediction, which defaults to the ``prediction`` column."""
    return col("rating") - (col("prediction") if prediction is None else prediction)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return sqrt(avg(error * error))


def error_metrics() -> dict[str, Column]:
    """Return error aggregates over ``rating`` and ``prediction``. Ratings without a prediction count as dropped."""
    return _metrics_from_sums(**_error_sum_exprs())


def _error_sum_exprs() -> dict[str, Column]:
    error = prediction_error()
    sums = (
        count(error),
        count("rating") - count(error),
        F.sum(error * error),
        F.sum(F.abs(error)),
    )
    return dict(zip(_ERROR_SUMS, sums))


def _metrics_from_sums(
    n_scored: Column, n_dropped: Column, squared: Column, absolute: Column
) -> dict[str, Column]:
    return {
        "n_scored": n_scored,
        "n_dropped": n_dropped,
        "rmse": sqrt(try_divide(squared, n_scored)),
        "mae": try_divide(absolute, n_scored),
    }


def error_sums(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute partial aggregates for `error_metrics` per group. Unlike the final metrics, these are additive."""
    return predictions.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in _error_sum_exprs().items())
    )


def combine_error_sums(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Merge `error_sums` per group and derive ``rmse`` and ``mae`` from the totals."""
    totals = sums.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _ERROR_SUMS)
    )
    return totals.withColumns(_metrics_from_sums(*map(col, _ERROR_SUMS)))


def errors_by(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `error_metrics` per group, or over the whole table if no columns are given."""
    return predictions.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in error_metrics().items())
    )


def errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute `error_metrics` by gender, age and occupation. An overall row is always included."""
    sums = explode_segments(error_sums(predictions, *DEMOGRAPHICS), overall=True)
    overall_row = predictions.sparkSession.range(1).select(
        lit("all").alias("dimension")
    )
    totals = combine_error_sums(
        sums.unionByName(overall_row, allowMissingColumns=True), *SEGMENT_COLUMNS
    )
    return totals.select(*SEGMENT_COLUMNS, *error_metrics())


def evaluate_holdout(
    predictions: DataFrame, n_train: int, train_mean: float | None
) -> HoldoutMetrics:
    """Compute the RMSE of the model and the training-mean baseline, both over the rows that have a prediction."""
    baseline = when(col("prediction").isNotNull(), lit(train_mean).cast("double"))
    metrics = itemgetter("n_scored", "n_dropped", "rmse")(error_metrics())
    return HoldoutMetrics(
        n_train,
        *predictions.agg(
            *metrics, root_mean_square(prediction_error(baseline))
        ).first(),
    )


class ModelComparison(NamedTuple):
    """RMSE of two models and the training-mean baseline, over the ratings that both models can score."""

    n_scored: int
    new_rmse: float | None
    current_rmse: float | None
    baseline_rmse: float | None


def compare_model_pair(
    ratings: DataFrame, new: FactorModel, current: FactorModel, train_mean: float | None
) -> ModelComparison:
    """Evaluate two models on the ratings that both can score."""
    scored = current.predict(
        materialize(new.predict(ratings)).withColumnRenamed("prediction", "new")
    )
    predictions = (col("new"), col("prediction"), lit(train_mean).cast("double"))
    rmse_exprs = (
        root_mean_square(prediction_error(prediction)) for prediction in predictions
    )
    return ModelComparison(
        *scored.dropna(subset=["new", "prediction"])
        .agg(count("*"), *rmse_exprs)
        .first()
    )


def compare_saved_models(
    documents: DataFrame,
    models: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
) -> DataFrame:
    """Compute each saved model's RMSE and flag the lowest as ``is_best``. Ties go to the simplest model.

    Each id's vectors, one per saved model, are collected into a single row, so the ratings need two joins in total
    rather than two per model. Shorter vectors are zero-padded so that one expression can score every rank.
    """
    hyperparams = ["model_rank", "num_iter", "reg_lambda"]
    n_models, max_rank = models.agg(count("*"), F.max("model_rank")).first()
    width = max(max_rank or 1, 1)

    def collect_vectors_by_model(
        factors: DataFrame, key: str, output_col: str
    ) -> DataFrame:
        with_rank = join_dimension(
            normalize_factor_ids(factors),
            models.select("model_name", "model_rank"),
            "model_name",
        )
        padded = concat(
            "features", array_repeat(lit(0).cast("float"), width - col("model_rank"))
        )
        vectors = map_from_entries(collect_list(struct("model_name", padded)))
        valid_factors = with_rank.where(is_valid_vector("features", col("model_rank")))
        return valid_factors.groupBy(key).agg(vectors.alias(output_col))

    users = collect_vectors_by_model(user_factors, "user_id", "users")
    movies = materialize(collect_vectors_by_model(movie_factors, "movie_id", "movies"))
    joined = join_document_ratings(
        documents, users, movies, "inner", width=n_models * width
    )
    joined = joined.select(
        "rating", "movies", explode("users").alias("model_name", "user")
    )
    joined = joined.withColumn("movie", try_element_at("movies", col("model_name")))
    errors = errors_by(
        joined.withColumn("prediction", dot("user", "movie", width)), "model_name"
    )

    n_scored = zeroifnull("n_scored")
    n_dropped = extract_ratings(documents).agg(count("*")).scalar() - n_scored
    metrics = models.join(errors, "model_name", "left").select(
        "model_name",
        *hyperparams,
        n_scored.alias("n_scored"),
        n_dropped.alias("n_dropped"),
        "rmse",
    )
    metrics = materialize(metrics)
    sort_keys = [
        rounded_sort_key(col("rmse"), defaults.TIE_DECIMALS),
        *map(asc_nulls_last, hyperparams),
        "model_name",
    ]
    best_model = metrics.dropna(subset="rmse").orderBy(sort_keys).first()
    return metrics.withColumn(
        "is_best", col("model_name").eqNullSafe(best_model and best_model.model_name)
    )


def ranking_quality(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and NDCG for each user in ``relevant``, given up to ``k`` recommendations each."""
    ranked = relevant.join(
        recommendations.select("user_id", "movie_id", "rank"),
        ["user_id", "movie_id"],
        "left",
    )
    totals = ranked.groupBy("user_id").agg(
        count("*").alias("n_relevant"),
        count("rank").alias("n_hits"),
        zeroifnull(F.sum(1 / log2(col("rank") + 1))).alias("gain"),
    )
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = element_at(
        array_literal(ideal_dcgs, "array<double>"),
        least("n_relevant", lit(k)).cast("int"),
    )
    return totals.select(
        "user_id",
        "n_relevant",
        "n_hits",
        (col("n_hits") / k).alias(f"precision_at_{k}"),
        (col("n_hits") / col("n_relevant")).alias(f"recall_at_{k}"),
        (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def movie_exposure(
    recommendations: DataFrame, popular_movies: DataFrame, served_users: DataFrame
) -> DataFrame:
    """Compute how often each popular movie is recommended and ranked first, and its share of ``served_users``."""
    counts = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_lists"), count_if(col("rank") == 1).alias("n_first")
    )
    exposure = (
        popular_movies.select("movie_id", "n_entries")
        .join(counts, "movie_id", "left")
        .fillna(0)
    )
    return exposure.withColumn(
        "list_share", try_divide("n_lists", served_users.agg(count("*")).scalar())
    )


def list_overlap(users: DataFrame, current: DataFrame, trial: DataFrame) -> DataFrame:
    """Compare each user's current and trial lists: their lengths, overlap size and whether the top movie matches."""
    combined = current.withColumn("is_trial", lit(False)).unionByName(
        trial.withColumn("is_trial", lit(True))
    )
    combined = combined.unionByName(users, allowMissingColumns=True)
    current_movie, trial_movie = (
        when(col("is_trial") == flag, col("movie_id")) for flag in (False, True)
    )
    current_first, trial_first = (
        F.max(when(col("rank") == 1, movie)) for movie in (current_movie, trial_movie)
    )
    return combined.groupBy("user_id").agg(
        count(current_movie).cast("int").alias("n_current"),
        count(trial_movie).cast("int").alias("n_trial"),
        array_size(
            array_intersect(collect_list(current_movie), collect_list(trial_movie))
        ).alias("n_common"),
        (current_first == trial_first).alias("same_first"),
    )


def coverage_by_month(events: DataFrame, model: FactorModel) -> DataFrame:
    """Count scorable and cold-start events (new user, new movie or both) per UTC month of ``received_at``."""
    with_month = events.select(
        "event_id",
        "user_id",
        "movie_id",
        to_utc_month("received_at").alias("month_start"),
    )
    users = model.users.select("user_id", lit(True).alias("has_user"))
    movies = model.movies.select("movie_id", lit(True).alias("has_movie"))
    joined = lookup_users_and_movies(with_month, users, movies, "left")
    coverage = (
        when(col("has_user") & col("has_movie"), "scored")
        .when(col("has_movie"), "new_user")
        .when(col("has_user"), "new_movie")
        .otherwise("new_both")
    )
    counts = joined.groupBy("month_start", coverage.alias("coverage")).agg(
        count("*").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    month_total = F.sum("n_events").over(Window.partitionBy("month_start"))
    return counts.withColumn("share", col("n_events") / month_total)
