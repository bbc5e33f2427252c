import re
from collections import Counter

import pytest
import xxhash

from matinee.llm.jobs import shard_documents
from matinee.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_rows, get_physical_plan, to_sorted_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents,
    make_edge_case_documents,
)


def test_assigns_shards_by_hash_slot_using_broadcast_join(spark, corpus, texts):
    lookup = build_lookup_table(256, 65_537)
    digests = [
        xxhash.xxh64_digest(text if doc_id is None else str(doc_id), 42)
        for doc_id, text in texts
    ]
    slots = [
        int.from_bytes(digest, "big", signed=True) % len(lookup) for digest in digests
    ]
    result = shard_documents(spark, corpus)
    assert_rows(
        result.select("doc_id", "slot", "shard"),
        [(row[0], s, lookup[s]) for row, s in zip(texts, slots)],
    )
    assert "BroadcastHashJoin" in get_physical_plan(result)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|partitioning", get_physical_plan(result)
    )


def test_slots_are_balanced_across_shards():
    slots_per_shard = Counter(build_lookup_table(100, 10_007))
    assert sorted(slots_per_shard) == list(range(100)) and set(
        slots_per_shard.values()
    ) == {100, 101}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(20, 10_007)
    after = build_lookup_table([s for s in reversed(range(20)) if s != 7], 10_007)
    assert 7 not in after
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.02 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_duplicates_from_one_source_shard_evenly_and_round_trip(spark, tmp_path):
    sharded = assign_shards(make_documents(spark, ["the same"] * 4000), 4)
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_rows(stored) == to_sorted_rows(sharded)
    assert [
        900 < count < 1100 for _, count in stored.groupBy("shard").count().collect()
    ] == [True] * 4


def test_preserves_input_columns(spark):
    assert_preserves_columns(
        assign_shards(make_edge_case_documents(spark), 3, table_size=31),
        "slot",
        "shard",
    )
