"""Bin-pack document pieces into sequences: dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus reduces to one packing problem over a length histogram
with at most ``capacity`` entries. The solution is a list of patterns, each with the number of sequences that use it.
Spark numbers the pieces of each length, and that row number determines a piece's sequence and offset.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from matinee.llm.corpus import unique_column_name
from matinee.reporting import log_metrics
from matinee.session import create_small_df
from matinee.sources.scratch import materialize

# Pieces of each length are numbered in this many hash buckets, so that a common length does not cause task skew.
_PARTS_PER_LENGTH = 1024
_SLOT_SCHEMA = "length long, first long, size long, first_sequence long, per_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences: ``contents`` as (length, count) pairs, with ``room`` tokens free."""

    contents: tuple[tuple[int, int], ...]
    sequences: int
    room: int


def pack_pieces(
    pieces: DataFrame, *, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, so that no sequence holds more than ``capacity`` tokens.

    Sequences are numbered from 0 and filled without gaps. Every row gets its own slot, including duplicates.
    The nullable ``order`` columns break ties between pieces of equal ``length``; the result does not depend on
    partitioning. Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in (
        pieces.groupBy(when(length.between(1, capacity), length).otherwise(0))
        .count()
        .collect()
    ):
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")

    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    patterns = fixed_patterns + best_fit_decreasing(remaining_counts)
    log_metrics(
        "packing",
        sequences=sum(pattern.sequences for pattern in patterns),
        fixed_by_dominance=sum(pattern.sequences for pattern in fixed_patterns),
        lower_bound=-(-int(counts @ np.arange(capacity + 1)) // capacity),
    )

    row_col = unique_column_name(pieces, "row")
    bucket = pmod(xxhash64(*order), _PARTS_PER_LENGTH)
    bucketed = pieces.select(
        struct("*").alias(row_col), length.alias("length"), bucket.alias("part")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        *(col(row_col)[name] for name in order)
    )
    numbered = bucketed.withColumn("within", row_number().over(bucket_window) - 1).join(
        bucket_offsets, ["length", "part"]
    )

    # Safe to broadcast: each length adds at most a few patterns, so the slot table is bounded by the capacity alone.
    slots = broadcast(
        create_small_df(pieces.sparkSession, _iter_slots(patterns), _SLOT_SCHEMA)
    )
    slot_index = col("earlier") + col("within") - col("first")
    assigned = numbered.join(slots, "length").where(
        (slot_index >= 0) & (slot_index < col("size"))
    )
    return assigned.select(
        f"{row_col}.*",
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into sequences with concatenated ``ids``, and ``doc_ids`` and ``lengths`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the remaining piece counts by length.

    Removing pieces only removes alternatives, so a dominant set stays dominant while its pieces remain available.
    """
    capacity, counts = len(counts) - 1, counts.copy()
    fixed_patterns: list[PackingPattern] = []
    while True:
        prev_num_patterns = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(counts, length)
            ):
                contents = tuple(Counter(dominant_set).items())
                num_sequences = min(
                    int(counts[size]) // num_pieces for size, num_pieces in contents
                )
                np.subtract.at(counts, dominant_set, num_sequences)
                fixed_patterns.append(
                    PackingPattern(
                        contents, num_sequences, capacity - sum(dominant_set)
                    )
                )
        if len(fixed_patterns) == prev_num_patterns:
            return fixed_patterns, counts


def _find_dominant_set(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the lengths in a dominant set of one piece of ``length`` and at most two others, or None.

    A set is dominant if any other pieces that could be packed with the first fit in the slots of the chosen ones.
    """
    free_space = len(counts) - 1 - length
    # Lengths of the other pieces that fit, ascending. The checks below need at most three pieces per length.
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    rest = candidates[:-1]
    if largest == free_space:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    num_compatible = np.searchsorted(rest, free_space - largest, side="right")
    # A pair is non-dominated only if neither piece fits with the largest and their combined length exceeds it.
    incompatible = rest[num_compatible:]
    pair_indices = (
        np.searchsorted(incompatible, free_space - incompatible, side="right") - 1
    )
    if np.any(
        (pair_indices > np.arange(len(incompatible)))
        & (incompatible + incompatible[pair_indices] > largest)
    ):
        return None
    return [length, largest, *rest[:num_compatible][-1:].tolist()]


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    capacity = len(counts) - 1
    free_space_key = attrgetter("room")
    patterns: list[PackingPattern] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        num_remaining = int(counts[length])
        while num_remaining:
            index = bisect_left(patterns, length, key=free_space_key)
            target = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), num_remaining, capacity)
            )
            per_sequence = min(target.room // length, num_remaining)
            num_filled = min(target.sequences, num_remaining // per_sequence)
            num_remaining -= per_sequence * num_filled
            extended = PackingPattern(
                (*target.contents, (length, per_sequence)),
                num_filled,
                target.room - per_sequence * length,
            )
            insort(patterns, extended, key=free_space_key)
            if target.contents and num_filled < target.sequences:
                insort(
                    patterns,
                    target._replace(sequences=target.sequences - num_filled),
                    key=free_space_key,
                )
    return patterns


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of that length's piece numbers to sequences and offsets."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for contents, num_sequences, _ in patterns:
        offset = 0
        for length, per_sequence in contents:
            yield length, assigned_counts[
                length
            ], per_sequence * num_sequences, first_sequence, per_sequence, offset
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
