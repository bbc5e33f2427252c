"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the output of the previous one. All but the last return exactly the columns of ``documents``.
Null text is treated as empty, ids may be null or duplicated, and an empty input produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from matinee.llm.corpus import DOCUMENT_COLUMNS, read_table
from matinee.llm.jobs import MIX_TARGETS, build_packing_manifest
from matinee.llm.keeping import load_or_build_table
from matinee.llm.line_templates import drop_recurring_lines
from matinee.llm.mixing import mix_to_targets, with_words_and_topic
from matinee.llm.quality_rules import apply_quality_rules, train_quality_model
from matinee.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. The model is trained on the labelled documents in ``sf_dir``."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS), model)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template occurs in an earlier document. Keep all rows and update ``n_chars`` where changed."""
    cleaned = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(size("dropped_lines") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights. Null is its own category in each."""
    mixed = mix_to_targets(
        with_words_and_topic(docs.select(*DOCUMENT_COLUMNS)), MIX_TARGETS
    )
    return mixed.where("selected").select(*DOCUMENT_COLUMNS)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", sequence_packing),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    Results are intermediate tables in the shared directory by default. If ``output_dir`` is set, they are persisted
    there and an interrupted run resumes after its last completed stage. An output directory is tied to one input
    location, whose tables must not change between runs; reusing it for another raises ValueError.
    """
    docs = read_table(spark, sf_dir, "documents")
    lineage = str(sf_dir)
    for name, stage in STAGES:
        lineage = f"{lineage} > {name}"
        docs = load_or_build_table(
            spark, output_dir, name, partial(stage, spark, docs, sf_dir), recipe=lineage
        )
    return docs
