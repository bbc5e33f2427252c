"""Tests for point-in-time recommendations for a user with a very long rating history."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from matinee import limits
from matinee.operators.serving import serve_requests, build_user_histories
from matinee.session import create_small_df
from matinee.sources.schemas import SCHEMAS
from matinee.sources.scratch import materialize
from tests.compare import assert_rows

NUM_MOVIES = 100_000


@pytest.mark.parametrize("block_numbers", [2_000_000, 400_000], ids=["whole", "split"])
def test_serves_top_unrated_movies_as_of_request_time(spark, configure, block_numbers):
    # Movie m has score -m and is rated at second m, so at second t the top unrated movies start at ID t + 1.
    configure(limits.BLOCK_ELEMENTS.setting, block_numbers)
    candidates_df = spark.range(NUM_MOVIES + 2).selectExpr(
        "id AS movie_id", "array(double(-id)) AS features"
    )
    events_df = spark.range(NUM_MOVIES).selectExpr(
        "1L AS user_id", "id AS movie_id", "timestamp_seconds(id) AS received_at"
    )
    user_factors_df = create_small_df(
        spark, [(1, [1.0])], "user_id bigint, features array<double>"
    )
    histories_df = materialize(
        build_user_histories(
            user_factors_df,
            create_small_df(spark, [], SCHEMAS["users"]),
            events_df,
            candidates_df,
        )
    )
    seconds = range(-1, NUM_MOVIES, 50)
    requests_df = spark.range(seconds.start, seconds.stop, seconds.step).select(
        col("id").alias("request_id"),
        lit(1).alias("user_id"),
        timestamp_seconds("id").alias("requested_at"),
    )
    expected = [
        (t, rank, 1, t + rank, -t - rank)
        for t in seconds
        for rank in (1, 2, 3)
        if t + rank < NUM_MOVIES + 2
    ]
    assert_rows(
        serve_requests(requests_df, histories_df, candidates_df, 1, 3), expected
    )
