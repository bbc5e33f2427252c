"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016), using built-in DataFrame functions.

Slot counts differ by at most one between shards, and few slots are reassigned when a shard is added or removed.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, pmod, posexplode, xxhash64

from matinee.functions.vectors import array_literal
from matinee.llm.corpus import text_or_empty

# Larger lookup tables are rejected to limit the broadcast size.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: int | Sequence[int], table_size: int) -> list[int]:
    """Return the shard id for each slot. Shards take the next free slot in their permutation, in round-robin order.

    ``shards`` is a shard count or a sequence of shard ids. ``table_size`` must be prime, so that stepping through
    the table with any stride visits every slot.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need at least one shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    if table_size < 2 or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"table_size must be prime, not {table_size}")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over all slots in an order that depends only on the shard id."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
    quotient, offset = divmod(digest, table_size)
    return (
        slot % table_size for slot in count(offset, quotient % (table_size - 1) + 1)
    )


def assign_shards(
    docs: DataFrame, shards: int | Sequence[int], *, table_size: int = 65_537
) -> DataFrame:
    """Add each document's ``slot`` and ``shard``, without a shuffle.

    The slot is a hash of the id, so rows with the same id are co-located, while duplicate texts and documents from
    the same source are distributed evenly. Rows with a null id are hashed by text, treating null text as empty.
    """
    shard_by_slot = array_literal(build_lookup_table(shards, table_size), "array<int>")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    shard_key = coalesce(col("doc_id").cast("string"), text_or_empty())
    with_slot = docs.drop("slot", "shard").withColumn(
        "slot", pmod(xxhash64(shard_key), table_size).cast("int")
    )
    return with_slot.join(
        broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    ).drop(lookup["slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new Parquet partition ``path/shard=<id>``. Large shards are written by multiple tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
