import random
import re

import numpy as np
import pytest
import xxhash

from matinee.llm.components import connected_components
from matinee.llm.jobs import group_near_duplicates
from matinee.llm.simhash import (
    find_near_duplicate_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from matinee.session import create_small_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import make_documents, make_edge_case_documents, prose


def expected_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match.group().lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (
            new_labels := np.where(adjacency, labels, len(values)).min(
                axis=1, initial=len(values)
            )
        )
        < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_groups_match_brute_force(spark, corpus, texts):
    fingerprints = [expected_fingerprint(text) for _, text in texts]
    groups = brute_force_components(fingerprints, 4)
    members = sorted(
        (
            (doc_id, group)
            for (doc_id, _), group in zip(texts, groups)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_ids = {group: doc_id for doc_id, group in members}
    expected = [
        (doc_id, f"{bits:016x}", min_ids.get(group))
        for (doc_id, _), bits, group in zip(texts, fingerprints, groups)
    ]
    assert_rows(group_near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 1024), (4, 3), (1, 3), (7, 20)]
)
def test_links_produce_same_components_as_brute_force(
    spark, as_if_large, max_distance, block_size
):
    rng = random.Random(max_distance)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    centres = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        *centres,
        *(
            flip_bits(centre, max_distance + index % 2)
            for index, centre in enumerate(centres)
        ),
    }
    # Add skew: these fingerprints share their low bits, and therefore one segment value.
    fingerprints |= {
        flip_bits(centres[5], rng.randint(2, 7), range(30, 64)) for _ in range(300)
    }
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    df = create_small_df(spark, zip(signed.tolist()), "fingerprint long")
    roots = signed[brute_force_components(signed.view(np.uint64), max_distance)]
    expected = [
        (node, root)
        for node, root in zip(signed.tolist(), roots.tolist())
        if node != root
    ]
    assert_rows(
        connected_components(find_near_duplicate_links(df, max_distance, block_size)),
        expected,
    )


def test_dense_group_produces_far_fewer_links_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(63) for b in range(63)}
    assert find_near_duplicate_links(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), 4
    ).count() < 10 * len(fingerprints)


def test_segment_join_uses_sort_merge_even_for_small_input(spark):
    plan = get_physical_plan(
        find_near_duplicate_links(
            spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), 4
        )
    )
    assert re.findall(r"(\w+Join) \[segment#", plan) == ["SortMergeJoin"]


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    links = create_small_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "high long, low long",
    )
    assert_rows(connected_components(links), [(node, 0) for node in range(1, 100)])


def test_finds_near_duplicates_and_large_exact_duplicate_group(spark, as_if_large):
    original = prose(0, 2000)
    texts = [
        prose(1),
        original,
        original + " more",
        original.replace("b", "B"),
        *["the same text again"] * 3000,
    ]
    group_sizes = (
        near_duplicate_groups(make_documents(spark, texts))
        .groupBy("component_id")
        .count()
    )
    assert_rows(group_sizes, [(0, 1), (1, 3), (4, 3000)])


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id"),
        zip([None, None, -(2**63), 0, 3, 4, 5, 5, 10, 11]),
    )
