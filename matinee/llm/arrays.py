"""Column expressions for regex matches within a text. None is quadratic in the number of matches."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    zip_with,
)

_BYTES_PER_CHARACTER = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, including those inside higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the offset on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(F.size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end`` (code points, end exclusive) and ``value``."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``replacement``. ``spans`` must be sorted by ``start`` and may overlap."""

    def apply_replacements(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            start = coalesce(start, lit(0))
            size = greatest(end - start, lit(0))
            chunk = substr(
                state.characters,
                start * _BYTES_PER_CHARACTER + 1,
                size * _BYTES_PER_CHARACTER,
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        parts = transform(
            spans,
            lambda span, i: concat(
                slice_text(get(state.reached, i - 1), span.start), span.replacement
            ),
        )
        return concat(
            array_join(parts, ""),
            slice_text(try_element_at(state.reached, lit(-1)), length(text)),
        )

    # A fixed-width encoding allows slicing by offset without scanning the preceding text.
    encoded = encode(make_valid_utf8(text), "UTF-32")
    running_max_end = prefix_scan(transform(spans, lambda span: span.end), greatest)
    return let(
        struct(encoded.alias("characters"), running_max_end.alias("reached")),
        apply_replacements,
    )
