"""Top-k dot product search for a batch of queries against a bounded block of candidates."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.batches import (
    flatten_lists,
    positions_within_runs,
    find_indices,
    to_matrix,
)

# Generous bound, relative to the vector norms, on the difference between two ways of computing a dot product.
ROUNDING_TOLERANCE = 1e-12

_QUERY_TILE = 1_024
_FIRST_CANDIDATE_TILE = 256
_MAX_CANDIDATE_TILE = 1_024


def tie_tolerance(decimals: int | None) -> float:
    """Return the largest difference between two scores that can tie at ``decimals`` places."""
    return 0.0 if decimals is None else 10.0**-decimals


class _Matches(NamedTuple):
    """Parallel arrays with the query row index, candidate id and score of each match."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class _Shelf:
    """Index of candidate vectors, sorted by descending norm so a search can stop once the rest cannot qualify."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, count: int, decimals: int | None
    ):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, vectors[:, 0], -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.count, self.decimals = count, decimals
        is_run_start = np.concatenate(
            [[True], (self.vectors[1:] != self.vectors[:-1]).any(axis=1)]
        )
        self.copies_before = positions_within_runs(np.cumsum(is_run_start))

    @cached_property
    def by_id(self) -> "_Shelf":
        """An index in which the query [1] ranks candidates by ascending id, as an all-zero query does in this one."""
        rank_scores = np.arange(len(self.ids), 0, -1.0)[:, None]
        return _Shelf(np.sort(self.ids), rank_scores, self.count, None)

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, excluded_ids: np.ndarray
    ) -> Iterator[_Matches]:
        """Yield the top matches, skipping excluded pairs, ordered by query and then by descending score."""
        excluded_cols = find_indices(self.ids, excluded_ids)
        for start in range(0, len(queries), _QUERY_TILE):
            in_tile = np.flatnonzero(
                (excluded_rows >= start) & (excluded_rows < start + _QUERY_TILE)
            )
            in_tile = in_tile[np.argsort(excluded_cols[in_tile])]
            tile = queries[start : start + _QUERY_TILE]
            matches = self._scan(
                tile, excluded_rows[in_tile] - start, excluded_cols[in_tile]
            )
            yield matches._replace(rows=matches.rows + start)

    def _scan(
        self, queries: np.ndarray, excluded_rows: np.ndarray, excluded_cols: np.ndarray
    ) -> _Matches:
        """Prefilter each tile with a matrix product, then rescore the candidates that reach a query's threshold."""
        query_norms = np.linalg.norm(queries, axis=1)
        tolerance = query_norms * self.lengths[0] * ROUNDING_TOLERANCE + tie_tolerance(
            self.decimals
        )
        max_copies = self.count + np.bincount(excluded_rows, minlength=len(queries))
        threshold = np.full(len(queries), np.finfo(float).min)
        matches = []
        for tile in self._tiles():
            is_active = query_norms * self.lengths[tile.start] + tolerance >= threshold
            active = np.flatnonzero(is_active)
            if not len(active):
                break
            scores = queries[active] @ self.vectors[tile].T
            excluded = np.arange(
                *np.searchsorted(excluded_cols, [tile.start, tile.stop])
            )
            excluded = excluded[is_active[excluded_rows[excluded]]]
            scores[
                np.searchsorted(active, excluded_rows[excluded]),
                excluded_cols[excluded] - tile.start,
            ] = -np.inf
            if tile.start == 0 and scores.shape[1] > self.count:
                threshold = np.maximum(
                    threshold, np.partition(scores, -self.count, axis=1)[:, -self.count]
                )

            mask = scores >= (threshold - tolerance)[active, None]
            if self.copies_before[tile].max() >= self.count:
                mask &= self.copies_before[tile] < max_copies[active, None]
            rows, cols = np.divmod(np.flatnonzero(mask), scores.shape[1])
            matches.append(self._scored(queries, active[rows], cols + tile.start))

            if sum(len(part.rows) for part in matches) > 2 * self.count * len(queries):
                matches = [top_k := self._best(matches)]
                is_kth = positions_within_runs(top_k.rows) == self.count - 1
                threshold[top_k.rows[is_kth]] = top_k.scores[is_kth]
        return self._best(matches)

    def _tiles(self) -> Iterator[slice]:
        start = 0
        width = max(_FIRST_CANDIDATE_TILE, 4 * self.count)
        while start < len(self.ids):
            yield slice(start, start + width)
            start = start + width
            width = min(2 * width, _MAX_CANDIDATE_TILE)

    def _scored(
        self, queries: np.ndarray, rows: np.ndarray, cols: np.ndarray
    ) -> _Matches:
        # Sum left to right so equal vectors get identical scores, which a matrix product does not guarantee.
        return _Matches(
            rows,
            self.ids[cols],
            np.cumsum(queries[rows] * self.vectors[cols], axis=1)[:, -1],
        )

    def _best(self, matches: list[_Matches]) -> _Matches:
        rows, ids, scores = map(np.concatenate, zip(*matches))
        sort_key = (
            scores if self.decimals is None else np.rint(scores * 10.0**self.decimals)
        )
        order = np.lexsort((ids, -sort_key, rows))
        order = order[positions_within_runs(rows[order]) < self.count]
        return _Matches(rows[order], ids[order], scores[order])


class Matcher:
    """Matches batches of queries against ``candidates``; see `matinee.operators.search` for the schema."""

    def __init__(
        self, candidates: pa.Table, size: int, count: int, decimals: int | None
    ):
        ids = np.asarray(candidates["candidate_id"])
        group_ids = np.asarray(candidates["shelf"])
        vectors = to_matrix(candidates["features"], size)
        self._size = size
        self._shelves = {
            group_id: _Shelf(
                ids[group_ids == group_id],
                vectors[group_ids == group_id],
                count,
                decimals,
            )
            for group_id in np.unique(group_ids)
        }
        candidate_rows, self._refused_queries = flatten_lists(candidates["excluded"])
        self._refusing_ids = ids[candidate_rows]

    def matches(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of the queries' passthrough columns followed by ``rank``, ``candidate_id`` and ``score``."""
        vectors = to_matrix(queries["features"], self._size)
        group_ids = np.asarray(queries["shelf"])
        is_zero = ~vectors.any(axis=1)
        for group_id in self._shelves.keys() & set(np.unique(group_ids)):
            index = self._shelves[group_id]
            if (mask := (group_ids == group_id) & ~is_zero).any():
                yield from self._search(
                    index, queries.filter(mask), vectors[mask], scale=1.0
                )
            if (mask := (group_ids == group_id) & is_zero).any():
                yield from self._search(
                    index.by_id,
                    queries.filter(mask),
                    np.ones((mask.sum(), 1)),
                    scale=0.0,
                )

    def _search(
        self, index: _Shelf, queries: pa.RecordBatch, vectors: np.ndarray, scale: float
    ) -> Iterator[pa.RecordBatch]:
        query_side_rows, query_side_ids = flatten_lists(queries["excluded"])
        candidate_side_rows = find_indices(
            np.asarray(queries["query_id"]), self._refused_queries
        )
        excluded_rows = np.concatenate(
            [query_side_rows, candidate_side_rows[candidate_side_rows >= 0]]
        )
        excluded_ids = np.concatenate(
            [query_side_ids, self._refusing_ids[candidate_side_rows >= 0]]
        )
        passthrough = queries.drop_columns(["features", "excluded"])
        for rows, ids, scores in index.search(vectors, excluded_rows, excluded_ids):
            ranks = (positions_within_runs(rows) + 1).astype(np.int32)
            yield pa.record_batch(
                [*passthrough.take(rows).columns, ranks, ids, scores * scale],
                names=[*passthrough.column_names, "rank", "candidate_id", "score"],
            )
