"""Approximate nearest neighbour search by inner product, using a k-means tree calibrated to a target recall.

The tree is built from a bounded sample and sent to every task. Each vector is then assigned to a leaf, and the leaves
are partitioned into blocks of bounded size, with large leaves split across several. A query is routed once to each
block containing leaves it probes, so a task holds one block in memory and streams the queries against it.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    xxhash64,
)

from matinee.functions.batches import (
    flatten_lists,
    positions_within_runs,
    split_batches,
    to_list_array,
    to_matrix,
)
from matinee.functions.vectors import array_literal
from matinee.llm.keeping import load_or_fit_arrays, load_or_build_table
from matinee.llm.kmeans_tree import KMeansTree, build_tree
from matinee.operators.joins import choose_num_partitions, repartition_if_small
from matinee.operators.ranking import top_per_group
from matinee.reporting import log_metrics
from matinee.session import create_small_df
from matinee.sources.scratch import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MAX_SAMPLE_ELEMENTS = 2**22
_SEARCH_GROWTH_FACTOR = 1.1
# The recall on the calibration queries must exceed the target by this many standard errors.
_CONFIDENCE = 2.0


class TreeIndex(NamedTuple):
    """A k-means tree and a persisted table of every ``vec_id`` with its ``vector`` and ``leaf``."""

    tree: KMeansTree
    entries: DataFrame


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    sample_numbers: int = _MAX_SAMPLE_ELEMENTS,
    **search_options: float,
) -> DataFrame:
    """Index ``vectors`` and run a single search. See `build_index` and `search_index` for the options."""
    return search_index(
        build_index(vectors, sample_numbers=sample_numbers), queries, **search_options
    )


def build_index(
    vectors: DataFrame,
    folder: str | None = None,
    *,
    branching: int = 16,
    leaf_size: int = 64,
    sample_numbers: int = _MAX_SAMPLE_ELEMENTS,
) -> TreeIndex:
    """Index every ``vec_id`` and ``embedding`` in a tree built from a sample of at most ``sample_numbers`` elements.

    If ``folder`` is given, the index is persisted there. An existing index is reused as is, regardless of ``vectors``.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite component or does not
    have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts last. If there are no
    valid rows, the index is empty.
    """
    spark = vectors.sparkSession
    build_params = f"{branching=}, {leaf_size=}, {sample_numbers=}"

    @cache
    def get_valid_vectors() -> DataFrame:
        return materialize(_prepare_vectors(vectors))

    def fit_tree() -> tuple[np.ndarray, ...]:
        most_common_dim = (
            get_valid_vectors()
            .groupBy(size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        if most_common_dim is None:
            return build_tree(np.zeros((1, 1)), branching, leaf_size).as_arrays()
        dim, num_vectors = most_common_dim
        sample = _sample_vectors(
            _filter_by_dimension(get_valid_vectors(), dim),
            num_vectors,
            max(1, sample_numbers // dim),
            dim,
        )
        return build_tree(sample.matrix, branching, leaf_size).as_arrays()

    tree = KMeansTree.from_arrays(
        *load_or_fit_arrays(spark, folder, "index_tree", fit_tree, recipe=build_params)
    )
    entries = load_or_build_table(
        spark,
        folder,
        "index_entries",
        lambda: _assign_leaves(get_valid_vectors(), tree),
        recipe=build_params,
    )
    return TreeIndex(tree, entries)


def search_index(
    index: TreeIndex,
    queries: DataFrame,
    *,
    count: int = 20,
    recall: float = 0.95,
    calibration_queries: int = 256,
    block_numbers: int = 2**20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``count`` matches found for each query.

    ``queries`` has ``vec_id`` and ``embedding``; invalid rows are dropped by the same rules as in the index. The score
    is the inner product, summed sequentially in double precision. Ties go to the smaller id, and a query never matches
    its own id. A query gets fewer than ``count`` results only if the index has too few vectors.

    The number of leaves probed is increased until a sample of up to ``calibration_queries`` queries reaches the target
    ``recall``, measured against a brute-force search over all vectors. Each task holds about ``block_numbers`` vector
    elements of the index in memory.
    """
    if index.entries.isEmpty():
        return create_small_df(
            queries.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )
    dim = index.tree.centres.shape[1]
    queries = materialize(_filter_by_dimension(_prepare_vectors(queries), dim))
    num_probes = _calibrate_leaf_count(
        index,
        _sample_vectors(queries, queries.count(), calibration_queries, dim),
        count,
        recall,
    )
    matches = _search(index, queries, num_probes, count, max(1, block_numbers // dim))
    return _rank_matches(matches, count).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    df = df.where(col("vec_id").isNotNull() & is_valid)
    return df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.where(size("vector") == dim)


def _to_local_vectors(rows: pa.RecordBatch | pa.Table, dim: int) -> _Vectors:
    return _Vectors(np.asarray(rows["vec_id"]), to_matrix(rows["vector"], dim))


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, dim: int
) -> _Vectors:
    """Collect up to ``sample_size`` vectors by id hash. A prefilter keeps the tasks' total output close to that size."""
    uniform_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
    candidates = vectors.where(
        uniform_hash * num_vectors < sample_size + 5 * math.sqrt(sample_size) + 25
    )
    return _to_local_vectors(
        candidates.orderBy(uniform_hash, "vec_id").limit(sample_size).toArrow(), dim
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], count)


def _assign_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    dim = tree.centres.shape[1]

    @arrow_udf("int")
    def find_leaf(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(column, dim)))

    return _filter_by_dimension(vectors, dim).withColumn("leaf", find_leaf("vector"))


def _best_matches(
    queries: _Vectors, candidates: _Vectors, scores: np.ndarray, count: int
) -> pa.RecordBatch:
    """Return the top ``count`` candidates per query from a ``scores`` matrix in which unscored pairs are ``-inf``.

    Matrix multiplication may round equal sums differently, so every candidate above or within rounding error of the
    cutoff is rescored in a fixed summation order.
    """
    scores[queries.ids[:, None] == candidates.ids] = -np.inf
    kth = max(0, scores.shape[1] - count)
    tolerance = (
        1e-12
        * np.abs(queries.matrix).sum(axis=1)
        * max(candidates.matrix.max(), -candidates.matrix.min())
    )
    cutoff = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= cutoff[:, None])
    exact_scores = np.zeros(len(rows))
    for query_component, candidate_component in zip(
        queries.matrix.T, candidates.matrix.T
    ):
        exact_scores += query_component[rows] * candidate_component[columns]
    order = np.lexsort((candidates.ids[columns], -exact_scores, rows))
    top_indices = order[positions_within_runs(rows[order]) < count]
    matches = {
        "query_id": queries.ids[rows[top_indices]],
        "vec_id": candidates.ids[columns[top_indices]],
        "score": exact_scores[top_indices],
    }
    return pa.record_batch(matches)


def _calibrate_leaf_count(
    index: TreeIndex, sample_queries: _Vectors, count: int, recall: float
) -> int:
    """Return the number of leaves to probe so that ``sample_queries`` reach ``recall`` against brute-force search."""
    tree = index.tree
    dim = sample_queries.matrix.shape[1]
    if not len(sample_queries.ids):
        return 1

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_matches = []
        for batch in split_batches(batches, len(sample_queries.ids)):
            candidates = _to_local_vectors(batch, dim)
            batch_matches = _best_matches(
                sample_queries,
                candidates,
                sample_queries.matrix @ candidates.matrix.T,
                count,
            )
            merged = pa.Table.from_batches([*top_matches, batch_matches])
            merged = merged.sort_by(
                [
                    ("query_id", "ascending"),
                    ("score", "descending"),
                    ("vec_id", "ascending"),
                ]
            )
            top_matches = merged.filter(
                positions_within_runs(merged["query_id"].to_numpy()) < count
            ).to_batches()
        yield from top_matches

    ground_truth = _rank_matches(
        index.entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), count
    )
    neighbour_leaves = (
        index.entries.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    neighbour_leaves = dict(neighbour_leaves.collect())
    probe_ranks = []
    for query_id, query in zip(sample_queries.ids.tolist(), sample_queries.matrix):
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(tree.best_bins(query))}
        probe_ranks.append(
            np.array(
                [rank_by_leaf[leaf] for leaf in neighbour_leaves.get(query_id, [])]
                or [0]
            )
        )

    num_probes, num_leaves = 1, sum(not children for children in tree.children)
    while True:
        recalls = np.array([np.mean(ranks < num_probes) for ranks in probe_ranks])
        if (
            num_probes == num_leaves
            or recalls.mean() - _CONFIDENCE * recalls.std() / math.sqrt(len(recalls))
            >= recall
        ):
            log_metrics(
                "tree search",
                leaves=num_leaves,
                visits=num_probes,
                calibrated_recall=float(recalls.mean()),
            )
            return num_probes
        num_probes = min(num_leaves, math.ceil(num_probes * _SEARCH_GROWTH_FACTOR))


def _search(
    index: TreeIndex,
    queries: DataFrame,
    num_probes: int,
    count: int,
    rows_per_block: int,
) -> DataFrame:
    """Return each query's top matches from every block that contains a leaf it probes."""
    tree = index.tree
    dim = index.tree.centres.shape[1]
    leaf_sizes = np.zeros(len(tree.children), np.int64)
    for leaf, leaf_size in index.entries.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = leaf_size
    # Leaves are laid out contiguously. Each entry is hashed to an offset in its leaf, and a block is a range of offsets.
    leaf_offsets = np.cumsum(leaf_sizes) - leaf_sizes
    first_block = leaf_offsets // rows_per_block
    last_block = (leaf_offsets + leaf_sizes - 1) // rows_per_block

    def select_leaves(query: np.ndarray) -> np.ndarray:
        ranked_leaves = tree.best_bins(query)
        leaves = list(islice(ranked_leaves, num_probes))
        while leaf_sizes[leaves].sum() <= count and (
            next_leaf := list(islice(ranked_leaves, 1))
        ):
            leaves += next_leaf
        leaves = np.sort(leaves)
        return leaves[leaf_sizes[leaves] > 0]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, num_probes + dim * int(last_block.max() + 1)
        ):
            query_leaves = [
                select_leaves(query) for query in to_matrix(batch["vector"], dim)
            ]
            row = np.repeat(
                np.arange(len(batch)), [len(leaves) for leaves in query_leaves]
            )
            leaf = np.concatenate(query_leaves)
            probe = np.repeat(
                np.arange(len(leaf)), (last_block - first_block + 1)[leaf]
            )
            row, leaf, block = (
                row[probe],
                leaf[probe],
                first_block[leaf[probe]] + positions_within_runs(probe),
            )
            group_starts = np.flatnonzero(
                np.diff(row, prepend=-1) | np.diff(block, prepend=-1)
            )
            leaves = to_list_array(
                leaf.astype(np.int32), np.diff(group_starts, append=len(leaf))
            )
            yield batch.take(row[group_starts]).append_column(
                "leaves", leaves
            ).append_column("block", pa.array(block[group_starts]))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, entry_batches = None, []
        for batch in _split_batches_by_block(batches):
            if batch["block"][0] != current_block:
                current_block = batch["block"][0]
                entry_batches = []
            if not batch["is_query"][0].as_py():
                entry_batches.append(batch)
            elif entry_batches:
                yield from _match_in_block(
                    pa.Table.from_batches(entry_batches), batch, dim, count
                )

    leaf_offset, leaf_size = (
        get(array_literal(values.tolist(), "array<bigint>"), col("leaf"))
        for values in (leaf_offsets, leaf_sizes)
    )
    block = floor((leaf_offset + pmod(xxhash64("vec_id"), leaf_size)) / rows_per_block)
    entries = index.entries.select(
        "vec_id", "vector", array("leaf").alias("leaves"), block.alias("block")
    )
    entries = entries.withColumn("vector", col("vector").cast("array<double>"))
    routed_queries = repartition_if_small(
        queries.select("vec_id", col("vector").cast("array<double>"))
    ).mapInArrow(route_queries, entries.schema)
    combined = entries.withColumn("is_query", lit(False)).union(
        routed_queries.withColumn("is_query", lit(True))
    )
    partitioned = combined.repartition(
        choose_num_partitions(combined), "block"
    ).sortWithinPartitions("block", "is_query")
    return partitioned.mapInArrow(search_partition, _MATCH_SCHEMA)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``block`` or ``is_query`` changes."""
    for batch in batches:
        group_keys = 2 * np.asarray(batch["block"]) + batch["is_query"].to_numpy(False)
        group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*group_starts, len(batch)])
        )


def _match_in_block(
    block: pa.Table, query_batch: pa.RecordBatch, dim: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches in a block, scoring each leaf against only the queries that probe it."""
    _, entry_leaves = flatten_lists(block["leaves"])
    order = np.argsort(entry_leaves, kind="stable")
    candidates = _to_local_vectors(block.take(order), dim)
    entry_leaves = entry_leaves[order]
    # Use many queries per tile to amortize the call overhead of each per-leaf matrix multiplication.
    for tile in split_batches([query_batch], max(1, len(entry_leaves) // 16)):
        queries = _to_local_vectors(tile, dim)
        rows, leaves = flatten_lists(tile["leaves"])
        leaf_order = np.argsort(leaves, kind="stable")
        probed_leaves, group_starts = np.unique(leaves[leaf_order], return_index=True)
        scores = np.full((len(tile), len(entry_leaves)), -np.inf)
        for leaf, query_rows in zip(
            probed_leaves, np.split(rows[leaf_order], group_starts[1:])
        ):
            leaf_slice = slice(*np.searchsorted(entry_leaves, [leaf, leaf + 1]))
            scores[query_rows, leaf_slice] = (
                queries.matrix[query_rows] @ candidates.matrix[leaf_slice].T
            )
        yield _best_matches(queries, candidates, scores, count)
