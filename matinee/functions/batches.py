"""Conversions between a task's Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

ArrowColumn = pa.Array | pa.ChunkedArray

_MAX_TILE_ELEMENTS = 2**18


def fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones. Spark takes quadratic time to convert a long run of them to Arrow."""
    array_columns = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    return df.withColumns({name: coalesce(name, array()) for name in array_columns})


def split_batches(
    batches: Iterable[pa.RecordBatch], row_width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of a matrix with ``row_width`` elements per batch row."""
    max_rows = max(1, _MAX_TILE_ELEMENTS // row_width)
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def to_matrix(vectors: ArrowColumn, size: int) -> np.ndarray:
    """Convert a column of lists of length ``size`` to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, size)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` into consecutive lists of the given ``sizes``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def flatten_lists(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of the non-null elements of a list column."""
    row_indices = np.repeat(
        np.arange(len(lists)), np.asarray(pc.list_value_length(lists).fill_null(0))
    )
    values = pc.list_flatten(lists)
    return row_indices[np.asarray(values.is_valid(), dtype=bool)], np.asarray(
        values.drop_null()
    )


def find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each of ``lookup_ids`` in the distinct ``ids``, or -1 if it is not found."""
    if not len(lookup_ids):
        return np.empty(0, int)
    return np.asarray(pc.index_in(lookup_ids, value_set=pa.array(ids)).fill_null(-1))


def positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
