"""Skew-tolerant joins of fact tables to dimension tables with one row per key.

The dimension is broadcast only if its size is within the session's broadcast threshold.
Otherwise both sides are shuffled, and hot keys are salted across many tasks.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matinee.session import get_shuffle_partitions
from matinee.sources.scratch import materialize

_SALT = "_salt"
_CELL = "_cell"
_PROBE_SHARE = 0.01
_MIN_SIGHTINGS = 10
_MAX_HOT_KEYS = 1_000
_BYTES_PER_CORE = 32 * 2**20
_BYTES_PER_PARTITION = 2**20
_MAX_COMMON_KEYS = 20_000
_HASHED_BYTES_PER_PARTITION = 32 * 2**20


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return _get_plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def _estimate_adjusted_bytes(rows: DataFrame) -> int:
    """Cap the size estimate at the total scan size, since Spark estimates a join as the product of its inputs."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return min(
        estimate_size_bytes(rows),
        sum(_get_plan_size_bytes(scans.apply(index)) for index in range(scans.size())),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *key)
        if _estimate_adjusted_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )


def choose_num_partitions(rows: DataFrame) -> int:
    """Choose a partition count by input size: at least one per core, capped at the session's shuffle partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(rows.sparkSession),
        max(cores, _estimate_adjusted_bytes(rows) // _BYTES_PER_PARTITION),
    )


def partitions_to_unnest(rows: DataFrame) -> int:
    """Return a partition count proportional to the stored size of nested ``rows``, which grow greatly when exploded."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        _estimate_adjusted_bytes(rows) // _BYTES_PER_PARTITION,
    )


def compute_salt(rows: DataFrame, n_salts: int) -> Column:
    """Compute a salt in ``[0, n_salts)`` by hashing the row, so it is deterministic across task retries.

    Double columns are excluded because computed values can differ in the last bit between attempts. Maps are
    also excluded.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "map<" not in dtype
    ]
    return pmod(F.hash(*hash_cols), n_salts)


class Salting:
    """Salting strategy for the hot values of ``key`` in ``facts``, which are detected lazily.

    A key is hot if it would fill over half of an average shuffle partition. Sampling is sufficient,
    since detection affects only partitioning and never the join result.
    """

    def __init__(self, facts: DataFrame, key: str):
        self._facts = facts
        self._key = key

    @cached_property
    def _hot(self) -> tuple[list, int]:
        partitions = get_shuffle_partitions(self._facts.sparkSession)
        counts = (
            self._facts.select(self._key)
            .sample(_PROBE_SHARE, seed=0)
            .rollup(self._key)
            .count()
        )
        top_counts = counts.orderBy(desc("count"), self._key).take(_MAX_HOT_KEYS + 1)
        # The first row is the rollup's grand total.
        shares = {
            value: count / top_counts[0]["count"]
            for value, count in top_counts[1:]
            if count >= _MIN_SIGHTINGS
        }
        hot_keys = [
            value for value, share in shares.items() if share * partitions > 0.5
        ]
        return hot_keys, math.ceil(8 * partitions * max(shares.values(), default=0))

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._hot[0])

    @property
    def join_columns(self) -> list[str]:
        return [self._key, _SALT] if self.has_hot_keys else [self._key]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt the fact rows with a hot or null key. No-op if there are no hot keys."""
        hot_keys, n_salts = self._hot
        if not hot_keys:
            return facts
        needs_salt = col(self._key).isNull() | col(self._key).isin(hot_keys)
        return facts.withColumn(
            _SALT, when(needs_salt, compute_salt(facts, n_salts)).otherwise(0)
        )

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension row once per salt."""
        hot_keys, n_salts = self._hot
        if not hot_keys:
            return dimension
        max_salt = when(col(self._key).isin(hot_keys), n_salts - 1).otherwise(0)
        return dimension.withColumn(_SALT, explode(sequence(lit(0), max_salt)))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salting: Salting | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``key``; ``how`` is inner, left, left_semi or left_anti.

    Hot key detection takes an extra scan of the key column of ``facts``. If recomputing ``facts`` is expensive, pass
    the ``salting`` of a cheaper table with the same keys, or set ``costly`` to materialize it first.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    if costly:
        facts = materialize(facts)
    salting = salting or Salting(facts, key)
    return (
        salting.scatter(facts)
        .join(salting.replicate(dimension), salting.join_columns, how)
        .drop(_SALT)
    )


def hint_shuffle_hash(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if ``dimension`` is too big to broadcast but has small partitions."""
    fits_in_memory = (
        _estimate_adjusted_bytes(dimension)
        <= get_shuffle_partitions(dimension.sparkSession) * _HASHED_BYTES_PER_PARTITION
    )
    return (
        dimension.hint("shuffle_hash")
        if fits_in_memory and not fits_broadcast(dimension)
        else dimension
    )


def _join_in_shards(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, owner: str
) -> DataFrame:
    """Join while keeping consecutive rows of each ``owner`` together, so repeated values compress in the shuffle.

    ``dimension`` is split into the fewest shards that each fit in one task. If there are fewer shards than cores,
    each shard is replicated to several tasks, and facts are distributed among the replicas by ``owner``.
    """
    spark = facts.sparkSession
    n_shards = max(
        2, math.ceil(_estimate_adjusted_bytes(dimension) / _HASHED_BYTES_PER_PARTITION)
    )
    if n_shards >= get_shuffle_partitions(spark):
        return facts.join(hint_shuffle_hash(dimension), key, how)
    n_replicas = math.ceil(spark.sparkContext.defaultParallelism / n_shards)

    def partition_by_shard(rows: DataFrame, replica_id: Column) -> DataFrame:
        partition_id = pmod(
            F.hash(col(key).cast("bigint")), n_shards
        ) * n_replicas + col(_CELL)
        return (
            rows.withColumn(_CELL, replica_id)
            .withColumn(_CELL, partition_id)
            .repartitionById(n_shards * n_replicas, _CELL)
        )

    replicated = partition_by_shard(
        dimension, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).hint("shuffle_hash")
    return (
        partition_by_shard(facts, pmod(xxhash64(owner), n_replicas).cast("int"))
        .join(replicated, [key, _CELL], how)
        .drop(_CELL)
    )


def lookup_long_tail(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    keys: DataFrame,
    *,
    partitions: int | None = None,
    owner: str | None = None,
    max_common: int = _MAX_COMMON_KEYS,
) -> DataFrame:
    """Like `join_dimension`, for ``facts`` that have no null keys and are cheaper to compute twice than to shuffle.

    The most frequent keys use a broadcast join, so only the long tail, which has no hot keys, is shuffled. ``keys`` is
    a cheap table with the join keys of ``facts``. Sampling it is sufficient, since it affects only the join strategy
    and never the result.

    ``partitions`` sets the minimum number of tasks for the tail join. If the keys are integers and consecutive rows
    repeat wide columns, instead set ``owner`` to the column that groups those rows. Frequent keys beyond
    ``max_common`` are joined with the tail.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    key_counts = (
        keys.select(key)
        .sample(_PROBE_SHARE, seed=0)
        .groupBy(key)
        .count()
        .where(col("count") >= _MIN_SIGHTINGS)
    )
    common_keys = broadcast(
        materialize(
            key_counts.orderBy(desc("count"), key).limit(max_common).select(key)
        )
    )
    common_rows = broadcast(dimension.join(common_keys, key, "left_semi"))
    head = facts.join(common_keys, key, "left_semi").join(common_rows, key, how)
    tail = facts.join(common_keys, key, "left_anti")
    if owner:
        return head.unionByName(_join_in_shards(tail, dimension, key, how, owner))
    if partitions:
        tail = tail.repartition(max(partitions, choose_num_partitions(dimension)), key)
    return head.unionByName(tail.join(hint_shuffle_hash(dimension), key, how))


class PartitionedFacts(NamedTuple):
    """Fact rows that are already salted, partitioned and sorted for joins on one key."""

    rows: DataFrame
    salting: Salting

    def join(self, dimension: DataFrame) -> DataFrame:
        """Perform an inner sort-merge join that shuffles only ``dimension``."""
        replicated = self.salting.replicate(dimension).hint("merge")
        return self.rows.join(replicated, self.salting.join_columns).drop(_SALT)


@contextmanager
def repeated_lookup(facts: DataFrame, key: str) -> Iterator[PartitionedFacts]:
    """Shuffle and cache ``facts`` once for repeated joins on ``key``, and unpersist on exit."""
    salting = Salting(facts, key)
    join_cols = salting.join_columns
    partitioned = salting.scatter(facts).repartition(
        choose_num_partitions(facts), *join_cols
    )
    partitioned = partitioned.sortWithinPartitions(*join_cols).persist()
    try:
        # Spark uses a cached table's partitioning and sort order only after the cache is materialized.
        partitioned.count()
        yield PartitionedFacts(partitioned, salting)
    finally:
        partitioned.unpersist()
