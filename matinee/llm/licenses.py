"""License scanning by diagonal voting, as used in sequence search (Wilbur and Lipman, 1983).

Word k-grams from each text are joined to the template k-grams. Each hit votes for its diagonal: its position in the
text minus its position in the template. An exact copy puts all votes on one diagonal, while each insertion or
deletion shifts later votes to a neighbouring one. Bands of neighbouring diagonals with enough votes are then aligned
word by word against their template, along with the surrounding text.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from matinee.functions.batches import to_list_array
from matinee.llm.corpus import document_key, repartition_if_small
from matinee.llm.license_texts import NAMES, NOTICES, Template
from matinee.llm.text_blocks import TextBlock, measure_texts
from matinee.session import create_small_df

_ALIGNMENTS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    *,
    gram_words: int = 3,
    max_shift: int = 8,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted license ``spans`` (start, end, label, score, exact) for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are compared by
    64-bit hash.

    Spans are zero-based, end-exclusive word offsets. The score is the number of words the span and template share in
    order, divided by the longer length. It is 1 for exact templates and at least ``min_score`` otherwise.
    Diagonals up to ``max_shift`` apart are merged, capped at a quarter of the template length. When fuzzy spans
    overlap, only the highest-scoring one is kept, with ties broken by longest span and then template order.

    Null and empty texts have no words and no spans. Each row is scanned independently and in full, so ids may be null
    or duplicated. Texts are shuffled at most once, for the join with their bands.
    """
    template_hashes = [
        _hashed_words(TextBlock(pa.array([template.text])))["words"][0].as_py()
        for template in templates
    ]
    if not template_hashes or not all(template_hashes):
        raise ValueError("need at least one template, and a word in each")
    kgram_rows = [
        (
            index,
            position,
            words[position : position + size],
            0 if template.exact else min(max_shift, len(words) // 4),
        )
        for index, (template, words) in enumerate(zip(templates, template_hashes))
        for size in [min(gram_words, len(words))]
        for position in range(len(words) - size + 1)
    ]
    metadata_rows = [
        (
            index,
            template.label,
            template.exact,
            len(words) * (1.0 if template.exact else min_score),
        )
        for index, (template, words) in enumerate(zip(templates, template_hashes))
    ]
    spark = docs.sparkSession
    template_kgrams = create_small_df(
        spark, kgram_rows, "template int, place int, gram array<long>, shift int"
    )
    template_metadata = create_small_df(
        spark, metadata_rows, "template int, label string, exact boolean, needed double"
    )

    texts = repartition_if_small(docs).select(document_key().alias("key"), "text")
    votes = _match_kgrams(
        texts, template_kgrams, sorted({len(kgram) for _, _, kgram, _ in kgram_rows})
    )
    bands = _group_diagonal_bands(votes).join(broadcast(template_metadata), "template")
    bands = bands.where(col("votes") * gram_words >= col("needed"))
    passages = _with_passages(
        bands, texts, math.ceil(max(map(len, template_hashes)) / min_score)
    )
    spans = passages.select(
        "key",
        "template",
        "label",
        "exact",
        "offset",
        inline(_align_passages(template_hashes)),
    )
    spans = spans.withColumns(
        {name: col(name) + col("offset") for name in ("start", "end")}
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "end", "label", "score", "exact"))
    )
    spans_by_doc = (
        _resolve_overlaps(spans).groupBy("key").agg(sorted_spans.alias("spans"))
    )

    word_counts = texts.select(
        "key", measure_texts(_word_counts, "n_words long").n_words.alias("n_words")
    )
    return word_counts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _hashed_words(block: TextBlock) -> dict[str, pa.Array]:
    return {
        "words": to_list_array(
            block.terms.long_hashes(), block.tally(block.terms.owner)
        )
    }


def _word_counts(block: TextBlock) -> dict[str, np.ndarray]:
    return {
        "n_words": block.count_bytes(np.diff(block.spelling > 0, prepend=False)) // 2
    }


def _match_kgrams(
    texts: DataFrame, template_kgrams: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Join text k-grams to template k-grams, returning one row per match with its ``diagonal`` and ``hit``."""
    hashed = texts.select(
        "key", measure_texts(_hashed_words, "words array<long>").words.alias("words")
    )
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(max(sizes))
    )
    text_kgrams = hashed.select(
        "key", posexplode(arrays_zip(*shifted)).alias("position", "window")
    )
    window = [col(f"window.w{offset}") for offset in range(max(sizes))]
    hashes = [
        when(window[size - 1].isNotNull(), xxhash64(*window[:size])) for size in sizes
    ]
    text_kgrams = text_kgrams.select("*", stack(lit(len(sizes)), *hashes).alias("hash"))
    hits = text_kgrams.join(
        broadcast(template_kgrams.withColumn("hash", xxhash64("gram"))), "hash"
    )
    hit = struct("position", (col("position") + F.size("gram")).alias("end"))
    diagonal = col("position") - col("place")
    return hits.select(
        "key", "template", "shift", diagonal.alias("diagonal"), hit.alias("hit")
    )


def _group_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Merge diagonals at most ``shift`` apart into bands, with total ``votes`` and word range ``low`` to ``high``."""
    diagonals = votes.groupBy("key", "template", "shift", "diagonal").agg(
        collect_set("hit").alias("hits")
    )
    # Votes from duplicate rows are already deduplicated, and all later steps can reuse this partitioning.
    diagonals = diagonals.repartition("key")
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "shift"
    )
    banded = diagonals.withColumn("apart", starts_new_band).withColumn(
        "band", count_if("apart").over(diagonal_window)
    )
    return banded.groupBy("key", "template", "band").agg(
        F.sum(F.size("hits")).alias("votes"),
        F.min(array_min("hits.position")).alias("low"),
        F.max(array_max("hits.end")).alias("high"),
    )


def _with_passages(
    bands: DataFrame, texts: DataFrame, max_span_words: int
) -> DataFrame:
    """Add each band's ``passage`` (its words plus up to ``max_span_words`` on each side) and its start ``offset``."""
    bands_by_doc = bands.groupBy("key").agg(
        collect_list(struct(*bands.drop("key").columns)).alias("bands")
    )
    candidate_docs = texts.join(bands_by_doc, "key").dropDuplicates(["key"])
    hashed = candidate_docs.withColumn(
        "words", measure_texts(_hashed_words, "words array<long>").words
    )
    offset = greatest(col("low") - max_span_words, lit(0))
    passage = F.slice("words", offset + 1, col("high") + max_span_words - offset)
    return hashed.select("key", "words", inline("bands")).withColumns(
        {"offset": offset, "passage": passage}
    )


def _matching_blocks(words: list[int], template_words: list[int]) -> list[Match]:
    return SequenceMatcher(
        None, words, template_words, autojunk=False
    ).get_matching_blocks()[:-1]


def _align_passages(template_hashes: Sequence[list[int]]) -> Column:
    """Align each band's passage to its template and return the spans matching at least ``needed`` words in order."""

    def align(
        words: list[int],
        band: tuple[int, int],
        template_words: list[int],
        min_matches: float,
    ) -> Iterator[dict]:
        pending_ranges = [band]
        max_span_words = math.ceil(len(template_words) ** 2 / min_matches)
        while pending_ranges:
            low, high = pending_ranges.pop()
            if not (seeds := _matching_blocks(words[low:high], template_words)):
                continue
            start, end = low + seeds[0].a, low + seeds[-1].a + seeds[-1].size
            # Extend outwards from the band so that an adjacent copy of the template is not matched instead.
            before = _matching_blocks(
                words[max(end - max_span_words, 0) : start][::-1],
                template_words[: seeds[0].b][::-1],
            )
            after = _matching_blocks(
                words[end : start + max_span_words],
                template_words[seeds[-1].b + seeds[-1].size :],
            )
            runs = [(start - run.a - run.size, run.size) for run in reversed(before)]
            runs += [(low + run.a, run.size) for run in seeds] + [
                (end + run.a, run.size) for run in after
            ]
            spans = (
                {
                    "start": first,
                    "end": last + size,
                    "score": matched / max(len(template_words), last + size - first),
                }
                for index, (first, _) in enumerate(runs)
                for (last, size), matched in zip(
                    runs[index:], accumulate(size for _, size in runs[index:])
                )
            )
            best = max(spans, key=lambda span: span["score"])
            if best["score"] >= min_matches / len(template_words):
                yield best
            pending_ranges += [
                (a, b) for a, b in ((low, start), (end, high)) if b - a >= min_matches
            ]

    @arrow_udf("array<struct<start: int, end: int, score: double>>")
    def align_bands(bands: pa.Array) -> pa.Array:
        results = [
            list(
                align(
                    band["passage"],
                    (band["low"], band["high"]),
                    template_hashes[band["template"]],
                    band["needed"],
                )
            )
            for band in bands.to_pylist()
        ]
        return pa.array(results, _ALIGNMENTS)

    relative_bounds = (
        (col(name) - col("offset")).alias(name) for name in ("low", "high")
    )
    return align_bands(struct("template", "needed", "passage", *relative_bounds))


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    position_window = Window.partitionBy("key", "exact").orderBy(
        "start", "end", "template"
    )
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "apart", col("exact") | (col("start") >= max_previous_end)
    )
    clustered = flagged.withColumn("cluster", count_if("apart").over(position_window))
    rank_window = Window.partitionBy("key", "exact", "cluster").orderBy(
        desc("score"), col("start") - col("end"), "template", "start"
    )
    return clustered.withColumn("merit", row_number().over(rank_window)).where(
        col("merit") == 1
    )
