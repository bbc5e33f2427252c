import math
from collections import Counter

import pytest

from matinee.operators import ratings as operators
from matinee.plans import ratings
from matinee.session import create_small_df
from tests import brute_force
from tests.compare import assert_rows, get_physical_plan, to_sorted_rows
from tests.samples import write_collections


def test_training_triples_cast_ids_to_bigint_and_ratings_to_double(spark):
    users_df = create_small_df(
        spark,
        [(1, [(2, 3.5)])],
        "_id int, movies array<struct<movieId int, rating float>>",
    )
    triples_df = operators.build_training_triples(users_df, strict=True)
    assert triples_df.dtypes == [
        ("user_id", "bigint"),
        ("movie_id", "bigint"),
        ("rating", "double"),
    ]
    assert_rows(triples_df, [(1, 2, 3.5)])


def test_incomplete_entries_are_counted_as_dropped_or_raise_in_strict_mode(
    spark, tmp_path, reported
):
    source = write_collections(
        tmp_path, users=[(4, None, None, None, [(1, 5), (2, None), None, (None, 1)])]
    )
    assert_rows(ratings.rating_triples(spark, source), [(4, 1, 5.0)])
    assert reported("rating entries") == {"n_entries": 4, "n_dropped": 3}
    strict_df = ratings.rating_triples(spark, source, strict=True)
    for action in (
        strict_df.collect,
        strict_df.count,
        strict_df.select("user_id", "movie_id").collect,
    ):
        with pytest.raises(
            Exception, match="entry 2 of user 4 has no movie or no rating"
        ):
            action()


def test_user_preferences_respect_sort_order_and_audience(spark, tmp_path):
    entries = [(3, 1), (1, 5), (4, None), (2, 5), (5, -(2**31))]
    source = write_collections(
        tmp_path, users=[(user_id, None, None, None, entries) for user_id in (1, 2, 3)]
    )
    highest_rated_df = ratings.user_preferences(
        spark, source, audience=2, highest_first=True
    )
    assert [row[:3] for row in to_sorted_rows(highest_rated_df)] == [
        (2, 1, 1),
        (2, 2, 2),
        (2, 3, 3),
        (2, 4, 5),
        (2, 5, 4),
    ]
    audience_df = create_small_df(spark, [[1], [1], [3], [None], [8]], "user_id bigint")
    lowest_rated_df = ratings.user_preferences(
        spark, source, audience=audience_df, length=1
    )
    assert [row[:3] for row in to_sorted_rows(lowest_rated_df)] == [
        (1, 1, 4),
        (3, 1, 4),
    ]


def test_popularity_threshold_is_exclusive(spark, tmp_path):
    source = write_collections(
        tmp_path, users=[(1, None, None, None, [(7, 1)] * 3 + [(8, None)] * 4)]
    )
    assert_rows(
        ratings.popular_movies(spark, source, threshold=3), [(8, 4, 1, None, None)]
    )


def test_random_split_is_complete_unbiased_and_deterministic(spark, given):
    rows = to_sorted_rows(ratings.train_test_split(spark, given))
    assert Counter((u, m, r) for u, _, m, r, _ in rows) == Counter(
        brute_force.read_ratings(given)
    )
    for key_fn in (
        lambda row: "all",
        lambda row: row[0],
        lambda row: row[2],
        lambda row: row[3],
    ):
        train_counts = Counter(key_fn(row) for row in rows if row[-1] == "train")
        for key, group_size in Counter(map(key_fn, rows)).items():
            assert (
                abs(train_counts[key] - 0.8 * group_size)
                <= 2.5 * math.sqrt(group_size) + 2
            )
    assert to_sorted_rows(ratings.train_test_split(spark, given)) == rows


def test_random_split_respects_seed_and_weights(spark, awkward):
    def get_split_labels(**options):
        return [
            row[-1]
            for row in to_sorted_rows(
                ratings.train_test_split(spark, awkward, **options)
            )
        ]

    assert get_split_labels(seed=1) != get_split_labels(seed=2)
    labels = get_split_labels(weights=(1, 3))
    assert labels.count("train") / len(labels) == pytest.approx(0.25, abs=0.02)
    with pytest.raises(ValueError, match="weights"):
        get_split_labels(weights=(0, 0))


def test_user_preferences_avoid_shuffle_and_push_down_user_filter(spark, given):
    plan = get_physical_plan(ratings.user_preferences(spark, given, audience=200))
    assert "Exchange hashpartitioning" not in plan
    assert "EqualTo(_id,200)" in plan


def test_popular_movies_scan_is_pruned_to_movie_ids(spark, given):
    popular_df = operators.get_popular_movies(
        spark.read.parquet(f"{given}/users.parquet")
    ).select("movie_id")
    assert (
        "ReadSchema: struct<movies:array<struct<movieid:bigint>>>"
        in get_physical_plan(popular_df)
    )
