import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from matinee.operators.joins import (
    Salting,
    join_dimension,
    lookup_long_tail,
    repeated_lookup,
)
from matinee.operators.ranking import latest_per_key, number_rows, top_per_group
from matinee.session import create_small_df
from tests.compare import assert_rows, get_physical_plan, to_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and a third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(400).selectExpr("id AS key", "id * 2 AS doubled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, as_if_large, how):
    joined_df = join_dimension(facts, dimension, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        facts.join(dimension, "key", how)
    )


def test_salting_limits_partition_skew(facts, dimension, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_sizes_df = (
        join_dimension(facts, dimension, "key", "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1.75 * NUM_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_long_tail_join_matches_plain_join_without_sorting(
    facts, dimension, as_if_large, how
):
    non_null_df = facts.fillna(450)
    joined_df = lookup_long_tail(non_null_df, dimension, "key", how, non_null_df)
    assert "Sort" not in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        non_null_df.join(dimension, "key", how)
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not Salting(spark.range(NUM_ROWS), "id").has_hot_keys


def test_small_dimension_table_is_broadcast(facts, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(facts, dimension, "key")
    )


def test_repeated_lookup_shuffles_only_uncached_side(facts, dimension):
    with repeated_lookup(facts, "key") as lookup:
        joined_df = lookup.join(dimension)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert to_sorted_rows(joined_df) == to_sorted_rows(facts.join(dimension, "key"))
    assert not lookup.rows.is_cached


def test_top_per_group_applies_partial_limit_before_shuffle(facts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(facts, ["key"], ["id"], 3)
    )


def test_top_per_group_is_exact_for_large_limits(facts):
    ranked_df = top_per_group(facts.where("id % 3 = 0"), ["key"], [desc("id")], 1_500)
    assert_rows(ranked_df, [(NUM_ROWS - 3 * rank, 7, rank) for rank in range(1, 1_501)])


def test_latest_per_key_treats_null_time_as_oldest(spark):
    df = create_small_df(
        spark,
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3)],
        "key int, time int, number int",
    )
    assert_rows(
        latest_per_key(df, ["key"], ["time", "number"]), [(1, 5, 2), (2, None, 3)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df, row_count = number_rows(spark.range(NUM_ROWS), [desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert row_count == NUM_ROWS
    assert_rows(numbered_df, [(value, NUM_ROWS - value) for value in range(NUM_ROWS)])


def test_number_rows_avoids_shuffle_for_small_input(spark):
    numbered_df, row_count = number_rows(spark.range(20), [desc("id")], "number")
    assert row_count == 20 and "Exchange" not in get_physical_plan(numbered_df)
    assert_rows(
        numbered_df.where("id < 3").join(spark.range(20), "id"),
        [(0, 20), (1, 19), (2, 18)],
    )
