"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures to find candidates.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, one segment differs in at most
one bit. Its two values are then equal, or become equal when that bit is replaced by a wildcard. Every segment value
is therefore indexed under itself and its single-wildcard variants, and an equi-join finds all candidates.

Fingerprints that share a segment value are grouped into blocks of bounded size. The join pairs blocks rather than
documents, and each verified pair of blocks emits only the edges needed to connect its fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from matinee.llm.components import connected_components, local_star_edges
from matinee.llm.corpus import document_key, repartition_if_small, text_or_empty
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import top_per_group
from matinee.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BLOCK_SIZE = 1024
# Block pairs with up to this many fingerprint pairs are checked inside the join, which filters out most candidates.
_PAIRS_CHECKED_IN_JOIN = 256


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. ``block_size`` does not affect recall. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. Links depend only on text, so duplicate ids do not merge
    components. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints, groups = _group_fingerprints(
        docs, shingle_words, max_distance, block_size
    )
    return join_dimension(fingerprints, groups, "fingerprint").select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to a single row with the smallest id, keeping all columns."""
    _, groups = _group_fingerprints(docs, shingle_words, max_distance, _BLOCK_SIZE)
    canonical_keys = groups.where(col("fingerprint") == col("root")).select(
        col("first").alias("key")
    )
    keyed_rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    # Use the remaining columns to break ties between rows with the same id and text.
    deduplicated = top_per_group(
        keyed_rows, ["key"], [col("row").dropFields("text").cast("string")], 1
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bit_votes = np.zeros(_BITS, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(hash_text(raw.as_py()) for raw in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect the distinct ``fingerprints`` into near-duplicate components."""
    segments = _segment_masks(max_distance)
    masks = [lit(sum(bits)).cast("long") for bits in segments]
    segment_values = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    members = fingerprints.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    members = members.select("fingerprint", struct("segment", "value").alias("cell"))
    block_counts = members.groupBy("cell").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    skewed_cells = materialize(
        block_counts.where(col("blocks") > 1).select(
            xxhash64("cell").alias("cell_hash"), "blocks"
        )
    )

    def with_block_count(df: DataFrame, cell_col: str) -> DataFrame:
        joined = join_dimension(
            df.withColumn("cell_hash", xxhash64(cell_col)),
            skewed_cells,
            "cell_hash",
            "left",
        )
        return joined.fillna(1, ["blocks"])

    block = pmod(F.hash("fingerprint"), col("blocks")).alias("block")
    cells = (
        with_block_count(members, "cell")
        .groupBy("cell", block)
        .agg(collect_list("fingerprint").alias("members"))
    )

    # A wildcard is a single-bit mask, or 0 for an exact match. A variant is the value with that bit set. Two different
    # values share a variant only if the bit is set in one and unset in the other, so each needs only one join side.
    wildcards = array(
        *(array(*(lit(bit).cast("long") for bit in [0, *bits])) for bits in segments)
    )
    value = col("cell.value")
    wildcard = col("wildcard")
    variants = materialize(cells).withColumn(
        "wildcard", explode(wildcards[col("cell.segment")])
    )
    variants = variants.withColumn(
        "variant", col("cell").withField("value", value.bitwiseOR(wildcard))
    )
    with_bit = variants.where(value.bitwiseAND(wildcard) == wildcard).select(
        "variant.*", "wildcard", "block", "members"
    )
    without_bit = with_block_count(
        variants.where(value.bitwiseAND(wildcard) == 0), "variant"
    )
    target_blocks = sequence(
        when(wildcard == 0, col("block")).otherwise(0), col("blocks") - 1
    )
    without_bit = without_bit.select(
        "variant.*",
        "wildcard",
        explode(target_blocks).alias("block"),
        col("members").alias("others"),
    )

    def has_near_duplicate(member: Column) -> Column:
        return exists(
            "others",
            lambda other: bit_count(member.bitwiseXOR(other)).between(1, max_distance),
        )

    is_candidate = (size("members") * size("others") > _PAIRS_CHECKED_IN_JOIN) | exists(
        "members", has_near_duplicate
    )
    # Force a sort-merge join: Spark estimates both sides from the cells before the explode and would broadcast one.
    candidates = (
        with_bit.hint("merge")
        .join(without_bit, ["segment", "value", "wildcard", "block"])
        .where(is_candidate)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _verified(a.values.to_numpy(), b.values.to_numpy(), max_distance)
                for a, b in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(local_star_edges(*np.concatenate(edges, axis=1))), ["high", "low"]
            )

    return candidates.select("members", "others").mapInArrow(
        verify_candidates, "high long, low long"
    )


def _segment_masks(max_distance: int) -> list[list[int]]:
    """Return the single-bit masks of each segment as signed 64-bit integers."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    n_segments = max_distance // 2 + 1
    bits = [1 << position for position in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
    return [
        bits[start:end]
        for start, end in pairwise(
            _BITS * index // n_segments for index in range(n_segments + 1)
        )
    ]


def _verified(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    edges = left[rows], right[columns]
    return local_star_edges(*edges) if len(rows) > len(left) + len(right) else edges


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's component ``root`` and ``first`` key."""
    texts = repartition_if_small(docs).select("doc_id", "text")
    fingerprints = materialize(
        texts.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    roots = connected_components(
        find_near_duplicate_links(distinct_fingerprints, max_distance, block_size)
    )
    with_root = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = materialize(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_keys = with_root.groupBy("root").agg(F.min("key").alias("first"))
    return fingerprints, join_dimension(with_root.drop("key"), canonical_keys, "root")
