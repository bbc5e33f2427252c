"""Data profiling for collections: row counts, value distributions and completeness."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from matinee.operators.catalog import explode_genre_tokens
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import number_rows
from matinee.operators.segments import SEGMENT_COLUMNS, explode_segments

_FILL_STATES = ("null", "placeholder", "empty", "blank", "filled")


def sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count ``n`` of each ``collection``."""
    counts = (
        df.agg(lit(name).alias("collection"), count("*").alias("n"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` per raw value, treating null as a distinct value."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def compute_distributions(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute both collections' row counts and the counts per gender, age, occupation and genre token.

    ``sort_order`` numbers the values within each dimension: nulls first, ages numerically and strings by code point.
    """
    genres = explode_genre_tokens(movies).select(lit("genre"), "genre")
    totals = sizes({"users": users, "movies": movies}).select(
        "collection", lit(None), "n"
    )
    counts = count_values(
        explode_segments(users).select(*SEGMENT_COLUMNS).union(genres), *SEGMENT_COLUMNS
    ).union(totals)
    age = when(col("dimension") == "age", col("dim_value").try_cast("int"))
    numbered, _ = number_rows(counts, ["dimension", age, "dim_value"], "number")
    offsets = numbered.groupBy("dimension").agg(F.min("number").alias("start"))
    sort_order = (col("number") - col("start") + 1).cast("int")
    return join_dimension(numbered, offsets, "dimension").select(
        *SEGMENT_COLUMNS, "n", sort_order.alias("sort_order")
    )


def build_non_null_counts(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that count each column's non-null values as ``n_<column>``."""
    return [count(name).alias(f"n_{name}") for name in columns]


def _classify_fill_state(field: StructField) -> Column:
    value = col(field.name)
    state = when(value.isNull(), "null")
    if isinstance(field.dataType, DoubleType | FloatType):
        state = state.when(isnan(value), "placeholder")
    if isinstance(field.dataType, StringType):
        state = (
            state.when(value == "null", "placeholder")
            .when(value.isin("", '""'), "empty")
            .when(value.rlike(r'\A("?)[ \t\r\n]+\1\z'), "blank")
        )
    return state.otherwise("filled").alias(field.name)


def count_fill_states(df: DataFrame) -> DataFrame:
    """Count the null, null-placeholder, empty, whitespace-only and populated values in each column.

    Strings count as empty or blank with or without surrounding JSON quotes.
    """

    def build_state_counts(name: str) -> Column:
        counts = (
            count_if(col(name) == state).alias(f"n_{state}") for state in _FILL_STATES
        )
        return struct(lit(name).alias("field"), *counts)

    states = df.select(*map(_classify_fill_state, df.schema))
    return states.agg(
        array(*map(build_state_counts, df.columns)).alias("fields")
    ).select(inline("fields"))
