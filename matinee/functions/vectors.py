"""Column expressions for vectors stored as fixed-size arrays.

Arithmetic is unrolled element by element, in double precision and from left to right. This keeps it within
Spark's codegen, which higher-order functions do not support, and gives equal vectors identical results.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    expr,
    from_json,
    lit,
    rint,
    sqrt,
)

_INFINITY = float("inf")


def _element_exprs(vector: str, size: int, start: int = 0) -> list[str]:
    return [f"double(get(`{vector}`, {index}))" for index in range(start, start + size)]


def _sum_exprs(terms: Iterable[str]) -> Column:
    return expr(" + ".join(terms))


def _squared_diff_exprs(left: str, right: str, size: int) -> list[str]:
    return [
        f"({a} - {b}) * ({a} - {b})"
        for a, b in zip(_element_exprs(left, size), _element_exprs(right, size))
    ]


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < _INFINITY


def is_valid_vector(vector: str, size: int | Column) -> Column:
    """Return whether the array has exactly ``size`` elements, all finite. The result is never null."""
    # This also rejects null elements: array_contains returns null rather than false if the array has one.
    no_nan_or_null = ~array_contains(vector, float("nan"))
    is_bounded = coalesce(
        is_finite(array_min(vector)) & is_finite(array_max(vector)), lit(True)
    )
    return coalesce(
        (array_size(vector) == size) & no_nan_or_null & is_bounded, lit(False)
    )


def dot(left: str, right: str, size: int, start: int = 0) -> Column:
    """Return the dot product of ``size`` elements from index ``start``, or null if either vector is null."""
    return _sum_exprs(
        f"{a} * {b}"
        for a, b in zip(
            _element_exprs(left, size, start), _element_exprs(right, size, start)
        )
    )


def length(vector: str, size: int) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, size))


def squared_distance(left: str, right: str, size: int) -> Column:
    """Return the squared Euclidean distance."""
    return _sum_exprs(_squared_diff_exprs(left, right, size))


def squared_distances(vector: str, others: str, size: int) -> Column:
    """Return the squared Euclidean distance to each vector in the array column ``others``."""
    return expr(
        f"transform(`{others}`, other -> {' + '.join(_squared_diff_exprs(vector, 'other', size))})"
    )


def divide_vector(vector: str, divisor: str, size: int) -> Column:
    """Divide each element of the vector by the column ``divisor``."""
    return expr(
        f"array({', '.join(f'try_divide({x}, `{divisor}`)' for x in _element_exprs(vector, size))})"
    )


def mean_vector(vector: str, size: int, weight: str | None = None) -> Column:
    """Aggregate vectors into their element-wise mean, optionally weighted by the column ``weight``."""
    template = f"sum({{}} * `{weight}`) / sum(`{weight}`)" if weight else "avg({})"
    return expr(
        f"array({', '.join(map(template.format, _element_exprs(vector, size)))})"
    )


def weighted_sum(vector: str, size: int, weight: str) -> Column:
    """Aggregate vectors into their element-wise sum, weighted by the column ``weight``."""
    return expr(
        f"array({', '.join(f'sum({x} * `{weight}`)' for x in _element_exprs(vector, size))})"
    )


def rounded_sort_key(value: Column, decimals: int | None) -> Column:
    """Return a sort key that ties values equal to ``decimals`` places, or the value itself if ``decimals`` is None."""
    return value if decimals is None else rint(value * 10.0**decimals)


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a possibly nested array literal that is sent to Spark as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(values)), data_type)
