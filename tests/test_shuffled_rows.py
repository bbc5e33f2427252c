"""Tests that jobs shuffle and buffer few rows when stored ratings are skewed toward one popular movie."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from matinee import limits
from matinee.operators import factors, joins, tastes
from matinee.plans import evaluation, insights
from tests.compare import assert_rows, get_physical_plan
from tests.samples import write_collections

USERS, REPEATS = 100, 50
EXPECTED_RMSE = 4 / (REPEATS + 1) ** 0.5


@pytest.fixture(scope="module")
def one_hit(tmp_path_factory):
    """Write skewed ratings and a model that always predicts 5.

    Each user repeatedly gives movie 7 a rating of 5, and gives one movie unique to that user a rating of 1.
    """
    movie_ids = [7, *range(1_000, 1_000 + USERS)]
    return write_collections(
        tmp_path_factory.mktemp("one_hit"),
        users=[
            (user_id, "F", 30, "cook", [(7, 5)] * REPEATS + [(1_000 + user_id, 1)])
            for user_id in range(USERS)
        ],
        movies=[
            (movie_id, None, "Drama|War" if movie_id == 7 else "Drama")
            for movie_id in movie_ids
        ],
        saved_models=[("als_model", 10, 10, 0.1, None)],
        user_factors=[(user_id, "als_model", [0.5] * 10) for user_id in range(USERS)],
        movie_factors=[(movie_id, "als_model", [1.0] * 10) for movie_id in movie_ids],
    )


def assert_popular_movies_not_shuffled(df):
    assert "SortMergeJoin [movie_id" not in get_physical_plan(
        df
    ) and "LeftAnti" in get_physical_plan(df)


def test_predictions_shuffle_only_long_tail_ratings(spark, one_hit, as_if_large):
    result_df = evaluation.actual_vs_predicted(spark, one_hit)
    assert_popular_movies_not_shuffled(result_df)
    assert_rows(
        result_df.groupBy("rating", "prediction").count(),
        [(5, 5.0, USERS * REPEATS), (1, 5.0, USERS)],
    )


def test_model_comparison_does_not_shuffle_hot_keys(spark, one_hit, as_if_large):
    with patch.object(
        factors, "lookup_long_tail", wraps=joins.lookup_long_tail
    ) as join_spy:
        result_df = evaluation.best_params(spark, one_hit)
    assert_popular_movies_not_shuffled(joins.lookup_long_tail(*join_spy.call_args.args))
    assert_rows(
        result_df.select("n_scored", "rmse", "is_best"),
        [(USERS * (REPEATS + 1), EXPECTED_RMSE, True)],
    )


def test_rmse_by_segment_does_not_shuffle_hot_keys(spark, one_hit, as_if_large):
    result_df = evaluation.rmse_by_segment(spark, one_hit)
    assert_popular_movies_not_shuffled(result_df)
    assert_rows(
        result_df.select("dim_value", "rmse"),
        [(value, EXPECTED_RMSE) for value in ("F", "30", "cook", None)],
    )


def test_ratings_are_projected_to_primitive_arrays_before_user_factor_join(
    spark, tmp_path, as_if_large
):
    rating_lists = [[None, (7, 4), (None, 3), (7, None), (8, 2), (7, 4)], None, []]
    source = write_collections(
        tmp_path,
        users=[
            (user_id, "F", 30, "cook", entries)
            for user_id, entries in enumerate(rating_lists)
        ],
        user_factors=[(0, "als_model", [0.5] * 10)],
        movie_factors=[(7, "als_model", [1.0] * 10)],
    )
    result_df = evaluation.rmse_by_segment(spark, source)
    assert re.search(
        r"Exchange hashpartitioning\(_id#.*\n.*Project .*movies#\d+\.movieid AS",
        get_physical_plan(result_df),
    )
    assert_rows(
        result_df.drop("dimension"),
        [(value, 2, 1, 1.0, 1.0) for value in ("F", "30", "cook", None)],
    )


def test_als_evaluate_does_not_shuffle_hot_keys(spark, one_hit, as_if_large):
    result_df = evaluation.als_evaluate(spark, one_hit)
    assert_popular_movies_not_shuffled(result_df)
    assert_rows(result_df.drop("mae"), [(USERS * (REPEATS + 1), 0, EXPECTED_RMSE)])


def create_vectors_df(spark, entity, count):
    return spark.range(count).selectExpr(
        f"id AS {entity}_id", f"array(float(id)) AS {entity}_features"
    )


@pytest.mark.parametrize(("how", "per_user"), [("inner", 50), ("left", 60)])
def test_user_vector_replication_is_bounded_with_many_long_tail_ratings(
    spark, as_if_large, how, per_user
):
    ratings_expr = "transform(sequence(0L, 59L), movie -> named_struct('movieid', movie, 'rating', 3)) AS movies"
    documents_df = spark.range(20).selectExpr("id AS _id", ratings_expr)
    user_factors_df = create_vectors_df(spark, "user", 20)
    movie_factors_df = create_vectors_df(spark, "movie", 50)
    joined_df = factors.join_document_ratings(
        documents_df, user_factors_df, movie_factors_df, how, width=1
    )
    assert not re.search(
        r"Exchange hashpartitioning\(movie_id", get_physical_plan(joined_df)
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len({(row.user_id, row.task) for row in rows}) == 20 * 2
    assert sorted(
        (row.user_id, row.movie_id, row.user_features, row.movie_features)
        for row in rows
    ) == [
        (user_id, movie_id, [user_id], [movie_id] if movie_id < 50 else None)
        for user_id in range(20)
        for movie_id in range(per_user)
    ]


@pytest.mark.parametrize(
    ("numbers", "in_place"), [(limits.BROADCAST_ELEMENTS.default, 25_000), (100, 100)]
)
def test_hot_keys_avoid_shuffle_up_to_broadcast_limit(
    spark, configure, monkeypatch, numbers, in_place
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(limits.BROADCAST_ELEMENTS.setting, numbers)
    monkeypatch.setattr(joins, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "_MIN_SIGHTINGS", 1)
    ratings_expr = "transform(sequence(0L, 24999L), movie -> named_struct('movieid', movie, 'rating', 3)) AS movies"
    user_factors_df = create_vectors_df(spark, "user", 2).toDF("user_id", "features")
    model = factors.FactorModel(
        user_factors_df,
        create_vectors_df(spark, "movie", 25_000).toDF("movie_id", "features"),
        1,
    )
    with patch.object(
        joins, "_join_in_shards", wraps=joins._join_in_shards
    ) as tail_join_spy:
        predictions_df = model.predict_stored(
            spark.range(1, 2).selectExpr("id AS _id", ratings_expr)
        )
    assert tail_join_spy.call_args.args[0].count() == 25_000 - in_place
    assert sorted(predictions_df.select("movie_id", "prediction").collect()) == [
        (movie_id, movie_id) for movie_id in range(25_000)
    ]


def count_user_partitions(df):
    [num_partitions] = re.findall(
        r"hashpartitioning\(user_id#.*?(\d+)\)", get_physical_plan(df)
    )
    return int(num_partitions)


def test_genre_profile_partition_count_scales_with_input_size(
    spark, one_hit, as_if_large, monkeypatch
):
    size_bytes = joins.estimate_size_bytes(
        spark.read.parquet(f"{one_hit}/users.parquet")
    )
    min_partitions = 2 * spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        joins, "_BYTES_PER_PARTITION", max(1, size_bytes // min_partitions)
    )
    result_df = insights.user_genre_profiles(spark, one_hit)
    assert count_user_partitions(result_df) >= min_partitions
    expected = [("Drama", REPEATS + 1, 1, USERS), ("War", REPEATS, 2, USERS)]
    assert_rows(result_df.groupBy("genre", "n_ratings", "rank").count(), expected)


def test_segment_totals_are_repartitioned_by_user_before_aggregation(
    spark, one_hit, as_if_large
):
    result_df = insights.genre_ratings_by_demographic(spark, one_hit)
    assert re.search(
        r"hashpartitioning\(user_id#\d+L, \d+\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )
    overall_df = result_df.where("dimension = 'all'").select(
        "genre", "n_ratings", "n_users"
    )
    assert_rows(
        overall_df,
        [("Drama", USERS * (REPEATS + 1), USERS), ("War", USERS * REPEATS, USERS)],
    )


def test_explode_and_genre_join_parallelism_scales_with_input_size(
    spark, one_hit, as_if_large
):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    with patch.object(tastes, "partitions_to_unnest", return_value=4 * num_partitions):
        result_df = insights.genre_ratings_by_demographic(spark, one_hit)
    for key in ("_id", "movie_id"):
        assert re.search(
            rf"hashpartitioning\({key}#\d+L, {num_partitions}\), REPARTITION_BY_NUM",
            get_physical_plan(result_df),
        )
    by_age_df = result_df.where("dimension = 'age'").select(
        "genre", "n_ratings", "n_users"
    )
    assert_rows(
        by_age_df,
        [("Drama", USERS * (REPEATS + 1), USERS), ("War", USERS * REPEATS, USERS)],
    )
