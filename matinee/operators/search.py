"""Top-k maximum inner product search without a cross join.

Candidates that fit within `BROADCAST_ELEMENTS` are broadcast, and queries are scored map-side. For larger sets,
only the highest-norm vectors are broadcast. That resolves every query that no lower-norm vector could improve
(the length pruning of Teflioudi et al., 2015); the other queries are shuffled to the index cells that could
still hold a better match. Both paths are exact, and pairs exist only as tiles of a matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    lit,
    log,
    percentile,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.functions.batches import fill_null_arrays
from matinee.functions.matching import ROUNDING_TOLERANCE, Matcher, tie_tolerance
from matinee.functions.vectors import rounded_sort_key, divide_vector, length
from matinee.limits import BROADCAST_ELEMENTS
from matinee.operators.cells import (
    CellIndex,
    Route,
    extend_schema,
    top_cells_route,
    row_size,
    within_reach,
)
from matinee.operators.joins import repartition_if_small
from matinee.operators.ranking import top_per_group
from matinee.reporting import log_metrics
from matinee.sources.scratch import materialize, materialize_with_metrics

_QUERY_KEYS = ["query_id", "shelf"]
_LENGTH_STEPS = 256
_CALIBRATION_QUERIES = 512


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    id_cols: tuple[str, str],
    size: int,
    count: int,
    *,
    decimals: int | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Find the top ``count`` candidates for each query, ordered by dot product descending and then by id.

    Both inputs have a bigint id, named by ``id_cols``, and ``features`` of ``size`` finite values. Either input
    may have ``excluded``, an array of ids from the other input that the row must not match. If both have an
    integer shard key ``shelf``, rows only match within a shard, and an id may occur once per shard.

    The result has the query's other columns, ``rank``, the candidate id and ``score``. Scores that are equal
    to ``decimals`` places are treated as ties.

    If ``recall`` is set, the search is approximate regardless of input size: each query probes only the most
    promising cells, as many as are needed to reach that recall on a sample of queries. Scores are still exact.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    spark = queries.sparkSession
    search = _TopKSearch(size, count, decimals)
    query_df = repartition_if_small(
        _standardize_input(queries, id_cols[0], "query_id"), *_QUERY_KEYS
    )
    candidate_df = _standardize_input(candidates, id_cols[1], "candidate_id")
    candidate_df, metrics = materialize_with_metrics(
        candidate_df.select("candidate_id", "shelf", "features", "excluded"),
        count=F.count("*"),
        weight=zeroifnull(F.sum(row_size())),
    )
    if recall is not None and metrics["count"]:
        matches = search.approximate(query_df, candidate_df, metrics["count"], recall)
    elif metrics["weight"] > BROADCAST_ELEMENTS.of(spark):
        matches = search.shuffled(query_df, candidate_df)
    else:
        matches = search.broadcast(query_df, candidate_df)
    matches = matches if "shelf" in queries.columns else matches.drop("shelf")
    return matches.withColumnsRenamed(
        {"query_id": id_cols[0], "candidate_id": id_cols[1]}
    )


def normalize_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """L2-normalize ``features`` so that dot products equal cosine similarities. Zero vectors are dropped."""
    nonzero = vectors.withColumn("_length", length("features", size)).where(
        col("_length") > 0
    )
    return nonzero.withColumn(
        "features", divide_vector("features", "_length", size)
    ).drop("_length")


def _standardize_input(df: DataFrame, id_col: str, standard_id_col: str) -> DataFrame:
    default_cols = {"shelf": lit(0), "excluded": array().cast("array<bigint>")}
    with_defaults = df.withColumns(
        {name: value for name, value in default_cols.items() if name not in df.columns}
    )
    return fill_null_arrays(with_defaults).withColumnRenamed(id_col, standard_id_col)


@dataclass(frozen=True)
class _TopKSearch:
    size: int
    count: int
    decimals: int | None

    def broadcast(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Broadcast ``candidates`` and score the queries map-side. The caller must check that the candidates fit."""
        broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
            candidates.toArrow()
        )
        matcher_args = (self.size, self.count, self.decimals)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(broadcast_candidates.value, *matcher_args)
            for batch in batches:
                yield from matcher.matches(batch)

        return queries.mapInArrow(match_batches, self._schema(queries))

    def shuffled(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run an exact search over a candidate set that is too large to broadcast."""
        norm_cutoff = self._broadcast_length(candidates)
        # A zero query vector scores every candidate equally, so it only needs the smallest ids.
        lowest_ids = (
            candidates.select("candidate_id")
            .orderBy("candidate_id")
            .take(8 * self.count)
        )
        has_low_id = col("candidate_id") <= lowest_ids[-1].candidate_id
        norm = length("features", self.size)
        should_broadcast = (norm > norm_cutoff) | has_low_id

        queries = materialize(queries)
        matches = materialize(
            self.broadcast(queries, candidates.where(should_broadcast))
        )
        is_resolved = (norm * norm_cutoff * (1 + ROUNDING_TOLERANCE) < col("floor")) | (
            (norm == 0) & has_low_id
        )
        unresolved = (
            self._with_floor(queries, matches)
            .where(~is_resolved.eqNullSafe(True))
            .select(queries.columns)
        )
        unresolved, metrics = materialize_with_metrics(unresolved, count=F.count("*"))
        remaining = candidates.where(~should_broadcast)
        if not metrics["count"] or not (n_remaining := remaining.count()):
            return matches

        index = CellIndex(remaining, n_remaining, self.size)
        unresolved = repartition_if_small(unresolved, *_QUERY_KEYS)
        partial_matches = matches.join(unresolved, _QUERY_KEYS, "left_semi")
        # Probe the most promising cell first to raise each query's score threshold, which prunes most other cells.
        probed_matches = self._best(
            partial_matches, self._visit(index, unresolved, top_cells_route(1))
        )
        bounded_queries = self._with_floor(unresolved, probed_matches).drop(
            "candidate_id"
        )
        refined_matches = self._best(
            partial_matches, self._visit(index, bounded_queries, within_reach)
        )
        return matches.join(unresolved, _QUERY_KEYS, "left_anti").unionByName(
            refined_matches
        )

    def approximate(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        n_candidates: int,
        recall: float,
    ) -> DataFrame:
        """Run an approximate search, probing enough cells per query to reach ``recall`` on a sample of queries."""
        index = CellIndex(candidates, n_candidates, self.size)
        queries = materialize(queries)
        sample = queries.orderBy(xxhash64(*_QUERY_KEYS)).limit(_CALIBRATION_QUERIES)
        ground_truth = self._best(
            self._visit(index, sample, top_cells_route(len(index)))
        )
        last_probe = ground_truth.agg(ceil(percentile("turn", recall))).first()[0] or 0
        log_metrics(
            "approximate search", cells=len(index), cells_per_query=last_probe + 1
        )
        matches = materialize(
            self._best(
                self._visit(index, queries, top_cells_route(last_probe + 1))
            ).drop("turn")
        )

        # Fall back to probing every cell for queries with too few matches.
        incomplete = queries.join(
            matches.where(col("rank") == self.count), _QUERY_KEYS, "left_anti"
        )
        incomplete, metrics = materialize_with_metrics(incomplete, count=F.count("*"))
        if not metrics["count"]:
            return matches
        fallback_matches = self._best(
            self._visit(index, incomplete, top_cells_route(len(index)))
        ).drop("turn")
        return matches.join(incomplete, _QUERY_KEYS, "left_anti").unionByName(
            fallback_matches
        )

    def _broadcast_length(self, candidates: DataFrame) -> float:
        """Use a log-scale histogram to find a norm cutoff such that all candidates above it fit in a broadcast."""
        norm_bin = ceil(log(length("features", self.size)) * _LENGTH_STEPS).alias(
            "step"
        )
        histogram = (
            candidates.groupBy(norm_bin).agg(F.sum(row_size())).dropna().collect()
        )
        budget = BROADCAST_ELEMENTS.of(candidates.sparkSession)
        for bin_idx, n_elements in sorted(histogram, reverse=True):
            budget -= n_elements
            if budget < 0:
                return math.exp(bin_idx / _LENGTH_STEPS) * (1 + ROUNDING_TOLERANCE)
        return 0.0

    def _with_floor(self, queries: DataFrame, matches: DataFrame) -> DataFrame:
        """Add ``floor``, the minimum score that could still enter each query's top k, and the k-th candidate's id."""
        kth_matches = matches.where(col("rank") == self.count).select(
            *_QUERY_KEYS, "candidate_id", "score"
        )
        min_score = coalesce(
            col("score") - tie_tolerance(self.decimals), lit(-math.inf)
        )
        return (
            queries.join(kth_matches, _QUERY_KEYS, "left")
            .withColumn("floor", min_score)
            .drop("score")
        )

    def _visit(self, index: CellIndex, queries: DataFrame, route: Route) -> DataFrame:
        """Return each query's top matches per cell selected by ``route``, dropping scores below ``floor`` if present."""
        schema = self._schema(queries, "turn int")
        arrow_schema = to_arrow_schema(schema)
        matcher_args = (self.size, self.count, self.decimals)

        def match_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
            matcher = Matcher(cell_candidates, *matcher_args)
            results = [
                result
                for batch in cell_queries.to_batches()
                for result in matcher.matches(batch)
            ]
            table = (
                pa.Table.from_batches(results).cast(arrow_schema)
                if results
                else arrow_schema.empty_table()
            )
            return (
                table.filter(pc.field("score") >= pc.field("floor"))
                if "floor" in table.column_names
                else table
            )

        return index.visit(queries, route, match_cell, schema)

    def _best(
        self, matches: DataFrame, extra_matches: DataFrame | None = None
    ) -> DataFrame:
        combined = (
            matches
            if extra_matches is None
            else matches.union(extra_matches.select(matches.columns))
        )
        order = [rounded_sort_key(col("score"), self.decimals).desc(), "candidate_id"]
        return top_per_group(combined, _QUERY_KEYS, order, self.count)

    @staticmethod
    def _schema(queries: DataFrame, *extra_fields: str) -> StructType:
        fields_ddl = ", ".join(
            [*extra_fields, "rank int", "candidate_id bigint", "score double"]
        )
        return extend_schema(
            queries.drop("features", "excluded").schema, fields_ddl
        ).toNullable()
