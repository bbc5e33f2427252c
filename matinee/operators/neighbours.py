"""Nearest neighbours by cosine similarity of dense vectors and by Jaccard similarity of movie audiences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    pmod,
    shiftleft,
    struct,
)

from matinee import defaults
from matinee.functions.batches import to_list_array
from matinee.limits import BLOCK_ELEMENTS
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import number_rows, top_per_group
from matinee.operators.search import find_top_matches, normalize_vectors
from matinee.sources.scratch import materialize

_MOVIES_PER_BLOCK = 1_024
_OVERLAPS_SCHEMA = "movie_id bigint, audience bigint, others array<bigint>, audiences array<bigint>, n_common array<bigint>"
_NEIGHBOURS_SCHEMA = (
    "movie_id bigint, rank int, other_movie_id bigint, n_common bigint, jaccard double"
)


def find_cosine_neighbours(
    vectors: DataFrame,
    candidate_vectors: DataFrame,
    key: str,
    size: int,
    count: int,
    recall: float | None = None,
) -> DataFrame:
    """Find each vector's ``count`` nearest neighbours in ``candidate_vectors`` by ``cosine``, excluding itself.

    Zero vectors have no direction and are dropped from both sides. Among identical candidates only the
    smallest ids can appear in a result, so the rest are pruned before the search.
    """
    neighbour_key = f"similar_{key}"
    queries = normalize_vectors(vectors.select(key, "features"), size).withColumn(
        "excluded", array(key)
    )
    pruned = top_per_group(
        candidate_vectors.select(key, "features"), ["features"], [key], count + 1
    )
    candidates = normalize_vectors(
        pruned.select(col(key).alias(neighbour_key), "features"), size
    )
    matches = find_top_matches(
        queries,
        candidates,
        (key, neighbour_key),
        size,
        count,
        decimals=defaults.TIE_DECIMALS,
        recall=recall,
    )
    return matches.withColumnRenamed("score", "cosine")


def find_jaccard_neighbours(
    users: DataFrame, movies: DataFrame, count: int
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each of ``movies`` by the Jaccard index of their sets of raters.

    This is a sparse matrix product computed in tiles, one per pair of movie blocks. A tile receives only the two
    slices of each rating list that fall in its blocks, builds a co-occurrence matrix and keeps each movie's top
    matches. An oversized tile is split by user, and its parts emit per-movie arrays of partial counts to be summed.
    Pairs only become rows after truncation to ``count``. The result is exact, and users are not sampled.
    """
    user_movies = users.select(
        "_id", explode(array_distinct("movies.movieid")).alias("movie_id")
    )
    audiences = (
        user_movies.groupBy("movie_id")
        .agg(F.count("*").alias("audience"))
        .join(movies, "movie_id", "left_semi")
    )
    # Put popular movies in the first few blocks, so a typical rating list spans few blocks however many there are.
    audiences, _ = number_rows(audiences, [desc("audience"), "movie_id"], "place")
    audiences = audiences.withColumn("block", ceil(col("place") / _MOVIES_PER_BLOCK))

    # collect_list is bounded: a user's slices are a subset of the list that their document already holds in one row.
    members = collect_list(struct("movie_id", "audience")).alias("members")
    slices = (
        join_dimension(user_movies, audiences, "movie_id")
        .repartition("_id")
        .groupBy("_id", "block")
        .agg(members)
    )
    user_slices = slices.groupBy("_id").agg(
        collect_list(struct("block", "members")).alias("slices")
    )
    pairs = (
        materialize(user_slices)
        .withColumn("left", explode("slices"))
        .withColumn("right", explode("slices"))
    )
    pairs = pairs.where("left.block <= right.block").select(
        "_id",
        (shiftleft("left.block", 32) + col("right.block")).alias("tile"),
        col("left.members").alias("rows"),
        expr("if(left.block < right.block, right.members, array())").alias("columns"),
    )
    n_elements = 2 * (array_size("rows") + array_size("columns"))
    parts = pairs.groupBy("tile").agg(
        ceil(F.sum(n_elements) / BLOCK_ELEMENTS.of(users.sparkSession)).alias("parts")
    )
    pairs = join_dimension(pairs, materialize(parts), "tile").withColumn(
        "part", pmod(F.hash("_id"), col("parts"))
    )

    def count_overlaps(tile: pa.Table) -> pa.Table:
        return _compute_tile_overlaps(
            tile, count if tile["parts"][0].as_py() == 1 else None
        )

    def merge_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_and_rank_overlaps(batches, count)

    overlaps = (
        pairs.drop("_id")
        .groupBy("tile", "part")
        .applyInArrow(count_overlaps, _OVERLAPS_SCHEMA)
    )
    return overlaps.groupBy("movie_id").applyInArrow(merge_overlaps, _NEIGHBOURS_SCHEMA)


def _jaccard(
    n_common: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> np.ndarray:
    return n_common / (n_left + n_right - n_common)


class _TileSide:
    """One axis of a tile: its sorted, distinct movie ``ids``, with the lists encoded as indices (``places``) into them."""

    def __init__(self, movie_lists: pa.ChunkedArray):
        movie_ids, audiences = map(np.asarray, pc.list_flatten(movie_lists).flatten())
        self.ids, first_idx, self.places = np.unique(
            movie_ids, return_index=True, return_inverse=True
        )
        self.audiences = audiences[first_idx]
        self.sizes = np.asarray(pc.list_value_length(movie_lists))


def _compute_tile_overlaps(tile: pa.Table, limit: int | None) -> pa.Table:
    """Return each movie's top ``limit`` co-occurring movies on the tile's other axis, or all of them if None."""
    rows = _TileSide(tile["rows"])
    columns = _TileSide(tile["columns"]) if len(tile["columns"][0]) else rows
    col_lists = to_list_array(columns.places, columns.sizes)
    raters = np.repeat(np.arange(len(tile)), rows.sizes)[np.argsort(rows.places)]
    movie_raters = np.split(raters, np.cumsum(np.bincount(rows.places))[:-1])
    n_common = np.array(
        [
            np.bincount(col_lists.take(idx).flatten(), minlength=len(columns.ids))
            for idx in movie_raters
        ]
    )

    def select_top_overlaps(
        source: _TileSide, target: _TileSide, counts: np.ndarray
    ) -> pa.Table:
        similarity = _jaccard(counts, source.audiences[:, None], target.audiences)
        top_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :limit]
        counts = np.take_along_axis(counts, top_idx, axis=1)
        arrays = {
            "others": target.ids[top_idx],
            "audiences": target.audiences[top_idx],
            "n_common": counts,
        }
        overlaps = {
            name: to_list_array(values[counts > 0], (counts > 0).sum(axis=1))
            for name, values in arrays.items()
        }
        return pa.table(
            {"movie_id": source.ids, "audience": source.audiences} | overlaps
        )

    if columns is rows:
        np.fill_diagonal(n_common, 0)
        return select_top_overlaps(rows, rows, n_common)
    return pa.concat_tables(
        [
            select_top_overlaps(rows, columns, n_common),
            select_top_overlaps(columns, rows, n_common.T),
        ]
    )


def _merge_and_rank_overlaps(
    batches: Iterator[pa.RecordBatch], count: int
) -> pa.RecordBatch:
    """Sum one movie's partial overlap counts across tiles and rank its top ``count`` neighbours."""
    other_ids, audiences, n_common = (np.empty(0, np.int64),) * 3
    for batch in batches:
        combined_ids = np.append(other_ids, pc.list_flatten(batch["others"]))
        other_ids, first_idx, inverse_idx = np.unique(
            combined_ids, return_index=True, return_inverse=True
        )
        audiences = np.append(audiences, pc.list_flatten(batch["audiences"]))[first_idx]
        n_common = np.bincount(
            inverse_idx, np.append(n_common, pc.list_flatten(batch["n_common"]))
        ).astype(np.int64)
    similarity = _jaccard(n_common, batch["audience"][0].as_py(), audiences)
    top_idx = np.argsort(-similarity, kind="stable")[:count]
    return pa.record_batch(
        {
            "movie_id": pa.repeat(batch["movie_id"][0], len(top_idx)),
            "rank": np.arange(1, len(top_idx) + 1, dtype=np.int32),
            "other_movie_id": other_ids[top_idx],
            "n_common": n_common[top_idx],
            "jaccard": similarity[top_idx],
        }
    )
