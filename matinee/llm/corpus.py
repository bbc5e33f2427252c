"""Corpus tables and the document conventions shared by all operators.

A documents table has ``doc_id`` and ``text``. Both may be null or duplicated, so results are joined back to their
rows on `document_key`. Any other column is passed through unchanged, unless the operator overwrites it with an
output column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from matinee.operators.joins import estimate_size_bytes
from matinee.sources.collections import Source, resolve_source

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum file split size. An input smaller than this per core is read with too few tasks to use all cores.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` with its stored schema."""
    return resolve_source(source).read(spark, name, None)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus across all cores before expensive text processing. Larger ones are not shuffled."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * _MIN_SPLIT_BYTES
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a join key from the document id and text hash. It sorts by id, with null ids last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, output_column: str
) -> DataFrame:
    """Left-join ``found`` from ``results``, which has one row per document ``key``, onto ``docs`` as ``output_column``.

    Unmatched documents get null. Document text is shuffled at most once.
    """
    join_key = unique_column_name(docs, f"{output_column}_key")
    renamed = results.select(
        col("key").alias(join_key), col("found").alias(output_column)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(renamed, join_key, "left")
        .drop(join_key)
    )
