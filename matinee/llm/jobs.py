"""Corpus jobs. Each runs one operator on a full input table with production settings.

A source provides ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them (doc_id, quality,
toxic; 0 or 1) and ``embeddings`` (vec_id, embedding). See each operator for its null and duplicate handling.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from matinee.llm.corpus import read_table
from matinee.llm.licenses import scan_licenses
from matinee.llm.line_templates import drop_recurring_lines
from matinee.llm.mixing import TemperedShares, mix_to_targets, with_words_and_topic
from matinee.llm.neighbours import build_index, search_index
from matinee.llm.packing import assemble_sequences, pack_pieces
from matinee.llm.quality_grades import (
    GradeModel,
    grade_documents,
    load_or_train_grade_model,
    train_grade_model,
)
from matinee.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    load_or_train_quality_model,
    train_quality_model,
)
from matinee.llm.sanitisation import GENERALISED, PERSONAL_DATA, REMOVED, sanitise
from matinee.llm.sharding import assign_shards, write_shards
from matinee.llm.simhash import near_duplicate_groups
from matinee.llm.tokens import tokenise_into_pieces
from matinee.sources.collections import Source

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_TARGETS = {
    "topic": TemperedShares(),
    "lang": TemperedShares(),
    "source": TemperedShares(),
}


def find_personal_data(spark: SparkSession, source: Source) -> DataFrame:
    """Count and locate the personal data (PII) in each document, along with terms that could reveal it.

    ``spans`` lists matches as kind:start:end, ordered by kind and start. ``base_sha256`` is the hash of the
    pattern-matched part of that list. ``sanitised_text`` is the redacted text to publish, or null if unchanged.
    """

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: Sequence[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [kind.name for kind in PERSONAL_DATA]
    return sanitise(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(base_kinds), 256).alias("base_sha256"),
        format_spans([*base_kinds, GENERALISED, REMOVED]).alias("spans"),
        when(size("spans") > 0, col("sanitised_text")).alias("sanitised_text"),
    )


def search_embeddings(
    spark: SparkSession,
    source: Source,
    *,
    query_every: int = 20,
    count: int = 20,
    index_dir: str | None = None,
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``, excluding itself.

    If ``index_dir`` is set, the index is persisted there and reused by later runs.
    """
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    return search_index(build_index(embeddings, index_dir), queries, count=count)


def check_quality_rules(
    spark: SparkSession, source: Source, *, model_dir: str | None = None
) -> DataFrame:
    """Evaluate each document using text statistics and a model trained on the quality labels.

    If ``model_dir`` is set, the model is persisted there and reused by later runs, which then need no labels.
    """
    docs = read_table(spark, source, "documents")
    model = load_or_train_quality_model(
        spark,
        model_dir,
        lambda: train_quality_model(docs, read_table(spark, source, "labels")),
    )
    return apply_quality_rules(docs, model).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "quality_probability"
    )


def grade_quality(
    spark: SparkSession, source: Source, *, model_dir: str | None = None
) -> DataFrame:
    """Grade each document as junk (0), well-formed but toxic (1) or clean (2), and flag likely clean ones as ``kept``.

    If ``model_dir`` is set, the model is persisted there and reused by later runs, which then need no labels.
    """
    docs = read_table(spark, source, "documents")

    def train() -> GradeModel:
        quality = col("quality").cast("int")
        toxic = col("toxic").cast("int")
        grade = when(quality == 0, 0).when(quality == 1, 2 - toxic)
        return train_grade_model(
            docs,
            read_table(spark, source, "labels").select("doc_id", grade.alias("grade")),
        )

    graded = grade_documents(docs, load_or_train_grade_model(spark, model_dir, train))
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def pack_documents(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer_dir: str | None = None,
    sequences_dir: str | None = None,
) -> DataFrame:
    """Assign each document chunk a position in a training sequence; see `build_packing_manifest`."""
    return build_packing_manifest(
        read_table(spark, source, "documents"), tokenizer_dir, sequences_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, sequences_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, returning a manifest with a checksum in place of each chunk's token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. If ``sequences_dir`` is set, the packed sequences are written
    there as Parquet. That directory must not already exist.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenise_into_pieces(docs, tokenizer_file, capacity=SEQUENCE_TOKENS)
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    packing_input = chunks if sequences_dir else chunks.drop("ids")
    packed = pack_pieces(
        packing_input, capacity=SEQUENCE_TOKENS, order=("doc_id", "piece", "ids_crc32")
    )
    if sequences_dir:
        assemble_sequences(packed).write.parquet(sequences_dir)
    return packed.drop("ids")


def group_near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicate_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Drop lines whose template occurs in an earlier document. Return the cleaned text and dropped line numbers."""
    cleaned = drop_recurring_lines(read_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def shard_documents(
    spark: SparkSession,
    source: Source,
    *,
    shards: int = 256,
    shards_dir: str | None = None,
) -> DataFrame:
    """Assign each document a slot and a shard, preserving all input columns.

    If ``shards_dir`` is set, each shard is also written to its own subdirectory. ``shards_dir`` must not already exist.
    """
    sharded = assign_shards(read_table(spark, source, "documents"), shards)
    if shards_dir:
        write_shards(sharded, shards_dir)
    return sharded


def mix_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Flag a sample covering 70% of the tokens, with temperature-scaled shares per source, language and topic."""
    mixed = mix_to_targets(
        with_words_and_topic(read_table(spark, source, "documents")), MIX_TARGETS
    )
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def label_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Label each document with the licenses it names or quotes.

    The base columns describe exact matches on license names. ``labels`` also includes licenses matched by their
    notices. ``score`` is the highest span score, or 0 if nothing matched.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    exact_spans = F.filter(spans, lambda span: span.exact)
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_spans).cast("long").alias("n_base"),
        array_min(exact_spans["start"]).cast("long").alias("first_word"),
        array_max(exact_spans["start"]).cast("long").alias("last_word"),
        format_labels(exact_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )
