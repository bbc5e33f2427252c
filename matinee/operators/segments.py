"""Segment users by gender, age and occupation in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

DEMOGRAPHICS = ("gender", "age", "occupation")
SEGMENT_COLUMNS = ("dimension", "dim_value")


def explode_segments(df: DataFrame, *, overall: bool = False) -> DataFrame:
    """Unpivot the demographic columns to one row per ``dimension``, with the raw value as a string in ``dim_value``.

    If ``overall`` is set, add an ``all`` dimension with a null value.
    """
    dimensions = {name: col(name) for name in DEMOGRAPHICS} | (
        {"all": lit(None)} if overall else {}
    )
    segments = [
        struct(lit(name).alias("dimension"), value.cast("string").alias("dim_value"))
        for name, value in dimensions.items()
    ]
    return df.select(inline(array(*segments)), *df.drop(*DEMOGRAPHICS).columns)
