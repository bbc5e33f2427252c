"""A vector index that partitions candidates by nearest centre, so a query is shuffled only to the cells it probes.

For n candidates there are about sqrt(n) cells. Only one summary row per cell is collected and
broadcast; the vectors stay distributed. See `matinee.operators.search` for the columns.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
)
from pyspark.sql.types import StructType

from matinee.functions.batches import split_batches, to_list_array, to_matrix
from matinee.functions.folds import uniform
from matinee.functions.matching import ROUNDING_TOLERANCE
from matinee.functions.vectors import array_literal, length, mean_vector
from matinee.limits import BLOCK_ELEMENTS
from matinee.sources.scratch import materialize

_SAMPLES_PER_PIVOT = 64
_SHELF_BITS = 63


class CellSummary(NamedTuple):
    """Per-cell statistics: centre, radius, maximum vector norm and a bitmask of the ``shelf`` values present."""

    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    shelves: np.ndarray

    def promise(self, queries: pa.RecordBatch) -> np.ndarray:
        """Estimate each query's best score in each cell."""
        norms = np.linalg.norm(self.centre, axis=1)
        estimates = (
            self._vectors(queries)
            @ self.centre.T
            * (self.longest / np.where(norms > 0, norms, 1))
        )
        return np.where(self._stocked(queries), estimates, -np.inf)

    def can_reach_floor(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return whether each cell could contain a candidate scoring at least each query's ``floor``."""
        vectors = self._vectors(queries)
        query_norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        upper_bound = np.minimum(
            vectors @ self.centre.T + query_norms * self.radius,
            query_norms * self.longest,
        )
        tolerance = query_norms * (self.longest + self.radius) * ROUNDING_TOLERANCE
        return self._stocked(queries) & (
            upper_bound + tolerance >= np.asarray(queries["floor"])[:, None]
        )

    def _vectors(self, queries: pa.RecordBatch) -> np.ndarray:
        return to_matrix(queries["features"], self.centre.shape[1])

    def _stocked(self, queries: pa.RecordBatch) -> np.ndarray:
        bit = np.asarray(queries["shelf"])[:, None] % _SHELF_BITS
        return (self.shelves >> bit) & 1 == 1


# A route returns the cells to probe for a batch of queries, concatenated in query order, and the number of
# cells per query.
Route = Callable[[CellSummary, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def top_cells_route(count: int) -> Route:
    """Build a route that probes the ``count`` cells with the highest estimated scores, best first."""

    def route(
        outline: CellSummary, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        negated_scores = -outline.promise(queries)
        top_cells = np.argpartition(negated_scores, count - 1, axis=1)[:, :count]
        order = np.argsort(
            np.take_along_axis(negated_scores, top_cells, axis=1), axis=1
        )
        return np.take_along_axis(top_cells, order, axis=1), np.full(
            len(queries), count
        )

    return route


def within_reach(
    outline: CellSummary, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Route each query to every cell whose score upper bound is at least the query's ``floor``."""
    reachable = outline.can_reach_floor(queries)
    return np.nonzero(reachable)[1], reachable.sum(axis=1)


def row_size() -> Column:
    """Return the size of a query or candidate row as a count of numeric elements."""
    return 2 + array_size("features") + coalesce(array_size("excluded"), lit(0))


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the columns in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


def _with_cell(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_centres = broadcast_centres.value
        offsets = (local_centres**2).sum(axis=1) / 2
        for batch in split_batches(batches, len(local_centres)):
            points = to_matrix(batch["features"], local_centres.shape[1])
            cell = (points @ local_centres.T - offsets).argmax(axis=1).astype(np.int32)
            radius = np.linalg.norm(points - local_centres[cell], axis=1)
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "radius", pa.array(radius)
            )

    return vectors.mapInArrow(
        assign_cells, extend_schema(vectors.schema, "cell int, radius double")
    )


def _choose_centres(candidates: DataFrame, count: int, size: int) -> np.ndarray:
    """Return the mean of the points nearest to each pivot. Pivots are sampled randomly, so they follow data density."""
    n_cells = math.isqrt(count)
    sample_key = uniform(0, "candidate_id", "shelf")
    sample = candidates.where(sample_key * count < _SAMPLES_PER_PIVOT * n_cells)
    pivots = to_matrix(
        sample.orderBy(sample_key)
        .limit(n_cells)
        .select("features")
        .toArrow()["features"],
        size,
    )
    points = _with_cell(candidates.select("features"), pivots)
    means = points.groupBy("cell").agg(mean_vector("features", size).alias("mean"))
    return to_matrix(means.toArrow().sort_by("cell")["mean"], size)


class CellIndex:
    """An index that assigns each of the ``count`` rows of ``candidates`` to the cell with the nearest centre."""

    def __init__(self, candidates: DataFrame, count: int, size: int):
        self._spark = candidates.sparkSession
        centres = _choose_centres(candidates, count, size)
        self._members = materialize(_with_cell(candidates, centres))
        summary = self._members.groupBy("cell").agg(
            F.max("radius").alias("radius"),
            F.max(length("features", size)).alias("longest"),
            expr(f"bit_or(shiftleft(1L, int(pmod(shelf, {_SHELF_BITS}))))").alias(
                "shelves"
            ),
            F.sum(row_size()).alias("weight"),
        )
        self._summary = summary.toArrow().sort_by("cell")
        cell_ids, *stats = (
            np.asarray(self._summary[name])
            for name in ("cell", "radius", "longest", "shelves")
        )
        self._shared = self._spark.sparkContext.broadcast(
            (cell_ids, centres[cell_ids], *stats)
        )

    def __len__(self) -> int:
        return len(self._summary)

    def visit(
        self,
        queries: DataFrame,
        route: Route,
        block_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup queries with the candidates in the cells they are routed to and apply ``block_fn`` to each block.

        Queries get a ``turn`` column, the cell's position in their route. To bound task size, both sides of an
        oversized cell are salted: candidates by ``shard`` and queries by ``crowd``.
        """
        routed = materialize(self._with_routes(queries, route))
        probes = routed.select(
            *queries.columns, posexplode("route").alias("turn", "cell")
        )
        n_query_blocks = self._blocks(
            probes.groupBy("cell").agg(F.sum(row_size()).alias("weight")).toArrow()
        )
        n_shards = self._blocks(self._summary)
        salted_probes = probes.withColumn(
            "crowd", pmod(F.hash("query_id"), n_query_blocks)
        )
        salted_probes = salted_probes.withColumn(
            "shard", explode(sequence(lit(0), n_shards - 1))
        )
        members = self._members.where(n_query_blocks > 0).withColumn(
            "shard", pmod(F.hash("candidate_id"), n_shards)
        )
        members = members.withColumn(
            "crowd", explode(sequence(lit(0), n_query_blocks - 1))
        )
        block_keys = ["cell", "crowd", "shard"]
        cogrouped = salted_probes.groupBy(block_keys).cogroup(
            members.groupBy(block_keys)
        )
        return cogrouped.applyInArrow(
            lambda left, right: block_fn(left.drop_columns(block_keys), right), schema
        )

    def _blocks(self, weights: pa.Table) -> Column:
        """Return the number of blocks for the row's cell, given each cell's total element count as ``weight``."""
        cell_ids = np.asarray(weights["cell"])
        totals = np.asarray(weights["weight"])
        block_counts = np.zeros(self._summary["cell"][-1].as_py() + 1, int)
        block_counts[cell_ids] = np.ceil(totals / BLOCK_ELEMENTS.of(self._spark))
        return get(array_literal(block_counts.tolist(), "array<int>"), col("cell"))

    def _with_routes(self, queries: DataFrame, route: Route) -> DataFrame:
        broadcast_summary = self._shared

        def assign_routes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_ids, *summary_fields = broadcast_summary.value
            for batch in split_batches(batches, len(cell_ids)):
                cell_indices, counts = route(CellSummary(*summary_fields), batch)
                yield batch.append_column(
                    "route", to_list_array(cell_ids[cell_indices], counts)
                )

        return queries.mapInArrow(
            assign_routes, extend_schema(queries.schema, "route array<int>")
        )
