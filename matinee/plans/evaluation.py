"""Jobs that validate saved models and evaluate their predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull

from matinee import defaults
from matinee.operators import evaluation
from matinee.operators.factors import check_model_health
from matinee.operators.ratings import (
    deduplicate_events,
    normalize_event_columns,
    get_popular_movies,
    select_user_ids,
)
from matinee.operators.recommend import top_movies
from matinee.operators.segments import DEMOGRAPHICS
from matinee.reporting import log_metrics
from matinee.sources.collections import Source, read_collection
from matinee.sources.models import SERVED_MODEL, ModelRef, NamedModel, read_model
from matinee.sources.scratch import materialize, materialize_with_metrics

TRIAL_MODEL = NamedModel("trial_b", 7)

_MODEL_TABLES = ("saved_models", "user_factors", "movie_factors")


def _predict_stored_ratings(
    spark: SparkSession, source: Source, model: ModelRef, *carried: str
) -> DataFrame:
    users = read_collection(spark, source, "users")
    return (
        read_model(spark, source, model)
        .predict_stored(users, *carried)
        .drop("position")
    )


def check_saved_models(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every saved model before use, flagging empty, partially saved and corrupt models."""
    return check_model_health(
        *(read_collection(spark, source, name) for name in _MODEL_TABLES)
    )


def best_params(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate every saved model on the stored ratings and flag the one with the lowest RMSE."""
    tables = (read_collection(spark, source, name) for name in _MODEL_TABLES)
    return evaluation.compare_saved_models(
        read_collection(spark, source, "users"), *tables
    )


def als_predict(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Predict a rating for each distinct user-movie pair in the rating events, dropping cold-start pairs."""
    pairs = (
        normalize_event_columns(read_collection(spark, source, "rating_events"))
        .select("user_id", "movie_id")
        .distinct()
    )
    return (
        read_model(spark, source, model).predict(pairs).where(isnotnull("prediction"))
    )


def actual_vs_predicted(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Return stored ratings with a saved model's predictions, dropping unscored ratings and logging their count."""
    users = read_collection(spark, source, "users")
    factors = read_model(spark, source, model)
    log_metrics("predictions", **factors.count_stored(users))
    return factors.predict_stored(users).drop("position").where(isnotnull("prediction"))


def als_evaluate(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Evaluate a saved model on the stored ratings, returning scored and dropped counts, RMSE and MAE."""
    return evaluation.errors_by(_predict_stored_ratings(spark, source, model))


def rmse(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Compute a saved model's root mean squared error on the deduplicated rating events."""
    events = deduplicate_events(
        read_collection(spark, source, "rating_events"), "user_id", "movie_id", "rating"
    )
    return evaluation.errors_by(
        read_model(spark, source, model).predict(events)
    ).select("rmse")


def rmse_by_segment(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Compute a saved model's error metrics overall and by gender, age and occupation."""
    return evaluation.errors_by_segment(
        _predict_stored_ratings(spark, source, model, *DEMOGRAPHICS)
    )


def ranking_metrics(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelRef = SERVED_MODEL,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Evaluate each user's recommendations against the movies they later rated 4 or higher.

    Returns precision, recall and NDCG per user, and logs the mean of each.
    """
    users = read_collection(spark, source, "users")
    factors = read_model(spark, source, model).for_users(select_user_ids(users))
    events = normalize_event_columns(read_collection(spark, source, "rating_events"))
    positive_events = events.where(col("rating") >= defaults.LIKED_RATING)
    relevant_pairs = materialize(
        positive_events.select("user_id", "movie_id").dropna().distinct()
    )
    top_k = top_movies(
        factors.for_users(relevant_pairs).for_movies(
            get_popular_movies(users, threshold)
        ),
        length,
    )
    metrics = evaluation.ranking_quality(top_k, relevant_pairs, length).join(
        factors.users, "user_id", "left_semi"
    )
    metrics, means = materialize_with_metrics(
        metrics, **{name: avg(name) for name in metrics.columns[-3:]}
    )
    log_metrics("mean list quality", **means)
    return metrics


def recommendation_exposure(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelRef = SERVED_MODEL,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Count how often each popular movie is recommended, to reveal concentration and gaps in catalog coverage."""
    users = read_collection(spark, source, "users")
    candidates = materialize(get_popular_movies(users, threshold))
    factors = (
        read_model(spark, source, model)
        .for_users(select_user_ids(users))
        .for_movies(candidates)
    )
    return evaluation.movie_exposure(
        top_movies(factors, length), candidates, factors.users
    )


def compare_model_lists(
    spark: SparkSession,
    source: Source,
    *,
    current: ModelRef = SERVED_MODEL,
    trial: ModelRef = TRIAL_MODEL,
    threshold: int = defaults.POPULARITY_THRESHOLD,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Measure the overlap between each user's recommendations from the current and trial models."""
    users = read_collection(spark, source, "users")
    candidates = materialize(get_popular_movies(users, threshold))
    models = (
        read_model(spark, source, model).for_users(select_user_ids(users))
        for model in (current, trial)
    )
    top_k_per_model = (
        top_movies(model.for_movies(candidates), length) for model in models
    )
    return evaluation.list_overlap(select_user_ids(users), *top_k_per_model)


def cold_start_report(
    spark: SparkSession, source: Source, *, model: ModelRef = SERVED_MODEL
) -> DataFrame:
    """Report how many rating events a saved model cannot score, by month and cold-start reason."""
    events = deduplicate_events(
        read_collection(spark, source, "rating_events"),
        "user_id",
        "movie_id",
        "received_at",
    )
    return evaluation.coverage_by_month(
        events.dropna(), read_model(spark, source, model)
    )
