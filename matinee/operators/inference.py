"""Field profiling and schema inference for a column of JSON documents."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
    parse_json,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from matinee.functions.strict_json import parse_object
from matinee.operators.joins import repartition_if_small
from matinee.session import bind_to_session, clone_session
from matinee.sources.scratch import materialize, materialize_with_metrics

# The keys leading to a value, with None for an array element. Stored in the ``location`` column.
FieldPath = tuple[str | None, ...]

# Variants do not preserve number formatting, so numbers outside strings are truncated: floats to one digit before the
# point or exponent, integers to twenty digits. Only integers that overflow 64 bits then parse as wide decimals.
_JSON_NUMBER_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+")|(\d)\d*+([.eE][\d.eE+-]*+)|(\d{1,20})\d*+'
)
_JSON_NUMBER_REPLACEMENT = "$1$2$3$4"
_WIDE_INTEGER_TYPES = ("DECIMAL(19,0)", "DECIMAL(20,0)")

# Maps variant types to JSON types. Any unlisted type is a number with a fraction or an exponent.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_JSON_TYPES |= dict.fromkeys(("BIGINT", *_WIDE_INTEGER_TYPES), "integer")


def profile_json_fields(lines: DataFrame, column: str) -> DataFrame:
    """Count values and documents per field path and JSON type, at any nesting depth.

    Lines that are not a single JSON object are skipped, and duplicate keys keep their last value. Documents are
    flattened one level at a time until no objects or arrays remain.
    """
    session = clone_session(lines.sparkSession)
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Shredding a materialized level would convert integers to decimals in fields that also hold fractional values.
    session.conf.set("spark.sql.variant.inferShreddingSchema", "false")
    text = col(column)
    document = when(
        parse_object(text).isNotNull(),
        parse_json(
            regexp_replace(text, _JSON_NUMBER_PATTERN, _JSON_NUMBER_REPLACEMENT)
        ),
    )
    roots = bind_to_session(session, repartition_if_small(lines.select(column))).select(
        monotonically_increasing_id().alias("line"),
        array().cast("array<string>").alias("location"),
        document.alias("container"),
    )
    level, levels = materialize(roots), []
    while True:
        level, metrics = materialize_with_metrics(
            _explode_containers(level.dropna(subset="container")),
            open=F.count("container"),
        )
        levels.append(level.drop("container"))
        if not metrics["open"]:
            return bind_to_session(
                lines.sparkSession, _count_field_types(reduce(DataFrame.union, levels))
            )


def _explode_containers(containers: DataFrame) -> DataFrame:
    """Explode each object or array into one row per direct child. ``container`` is null for scalar children."""
    values = containers.lateralJoin(
        containers.sparkSession.tvf.variant_explode(col("container").outer())
    )
    first_char = substring(to_json("value"), 1, 1)
    is_container = first_char.isin("{", "[")
    return values.select(
        "line",
        array_append("location", col("key")).alias("location"),
        when(is_container, first_char)
        .otherwise(schema_of_variant("value"))
        .alias("kind"),
        when(is_container, col("value")).alias("container"),
    )


def _count_field_types(values: DataFrame) -> DataFrame:
    def format_segment(segment: Column) -> Column:
        return coalesce(concat(lit("."), segment), lit("[]"))

    variant_type = col("kind")
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    derived_cols = {
        "path": substr(array_join(transform("location", format_segment), ""), lit(2)),
        "json_type": coalesce(try_element_at(type_map, variant_type), lit("double")),
        "is_wide": variant_type.isin(*_WIDE_INTEGER_TYPES),
    }
    per_line = (
        values.groupBy("line", "location", "kind")
        .agg(F.count("*").alias("n_values"))
        .withColumns(derived_cols)
    )
    # Keys containing dots can give different fields the same path; count each document once per path and type.
    row_number = F.row_number().over(
        Window.partitionBy("line", "path", "json_type").orderBy("location", "kind")
    )
    counts = per_line.withColumn("n_docs", (row_number == 1).cast("bigint"))
    return _sum_counts(counts, "path", "json_type", "location", "is_wide")


def count_types_by_path(profile: DataFrame) -> DataFrame:
    """Aggregate the output of `profile_json_fields` by dotted ``path`` and ``json_type``."""
    return _sum_counts(profile, "path", "json_type")


def _sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("n_values").alias("n_values"), F.sum("n_docs").alias("n_docs")
    )


def infer_merged_schema(
    profile: DataFrame, max_fields: int | None = None
) -> StructType:
    """Infer a schema that lets ``from_json`` read every document. Incompatible types fall back to string.

    The schema has one entry per field path, with no limit by default. If keys may be dynamic, set ``max_fields`` to
    raise an error instead of building a schema that grows with the collection.
    """
    json_type = when(col("is_wide"), "double").otherwise(col("json_type"))
    fields = profile.groupBy("location").agg(collect_set(json_type).alias("kinds"))
    if max_fields is not None and (count := fields.count()) > max_fields:
        raise ValueError(
            f"the documents have {count} fields, more than max_fields = {max_fields}"
        )
    types_by_path = defaultdict(set, {(): {"object"}})
    child_keys = defaultdict(set)
    for (*parent, segment), json_types in fields.collect():
        types_by_path[(*parent, segment)].update(json_types)
        child_keys[tuple(parent)].add(segment)

    def infer_type(path: FieldPath) -> DataType:
        json_types = types_by_path[path] - {"null"}
        if json_types == {"object"}:
            return StructType(
                [
                    StructField(key, infer_type((*path, key)))
                    for key in sorted(child_keys[path])
                ]
            )
        if json_types == {"array"}:
            return ArrayType(infer_type((*path, None)))
        if json_types == {"boolean"}:
            return BooleanType()
        if json_types == {"integer"}:
            return LongType()
        return (
            DoubleType()
            if json_types and json_types <= {"integer", "double"}
            else StringType()
        )

    return infer_type(())
