"""Ranking and row numbering that avoid sending a large table or a skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from matinee.functions.vectors import array_literal
from matinee.limits import BLOCK_ELEMENTS
from matinee.operators.joins import compute_salt
from matinee.session import get_shuffle_partitions
from matinee.sources.scratch import materialize, materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row position in the low 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33
_NUMBERS_PER_ROW = 200


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark's window group limit truncates each group to ``count`` rows per task before the shuffle. When ``count``
    is too large for that optimization, a first pass over salted groups does the same.
    """

    def take_top(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(rank_col, rank).where(col(rank_col) <= count)

    spark = df.sparkSession
    if count >= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top(df, *group_cols, compute_salt(df, get_shuffle_partitions(spark)))
    return take_top(df, *group_cols)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``recency_cols``, treating nulls as oldest."""
    return top_per_group(
        df, key_cols, [desc_nulls_last(name) for name in recency_cols], 1, "_age"
    ).drop("_age")


def number_rows(df: DataFrame, order: Order, output_col: str) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers and also return the row count. ``order`` must not have ties.

    Each range partition is numbered independently, then offset by the sizes of the preceding partitions.
    Only the partition sizes are collected to the driver. Small inputs use a single partition.
    """
    df, metrics = materialize_with_metrics(df, count=F.count("*"))
    if metrics["count"] * _NUMBERS_PER_ROW <= BLOCK_ELEMENTS.of(df.sparkSession):
        ordered = df.coalesce(1).sortWithinPartitions(*order)
        return (
            ordered.withColumn(output_col, monotonically_increasing_id() + 1),
            metrics["count"],
        )
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    position = col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    numbered = with_ids.withColumn(
        output_col,
        get(array_literal(offsets, "array<bigint>"), partition_id) + position,
    )
    return numbered, metrics["count"]
