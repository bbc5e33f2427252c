"""Column expressions for genre lists, external ids, titles and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    collate,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    trim,
    when,
)


def genre_tokens(genres: Column | str) -> Column:
    """Split a pipe-delimited genre list, keeping empty and duplicate tokens."""
    return split(genres, r"\|")


def distinct_genres(genres: Column | str) -> Column:
    """Return the distinct non-empty tokens of a genre list, preserving case and whitespace."""
    return array_remove(array_distinct(genre_tokens(genres)), "")


def first_genre(genres: Column | str) -> Column:
    """Return the first token of a genre list, or null if that token is empty."""
    return nullif(substring_index(genres, "|", 1), lit(""))


def parse_external_id(external_id: Column | str) -> Column:
    """Parse an external id as a bigint. Return null unless it is 1 to 18 ASCII digits after trimming spaces."""
    digits = trim(external_id)
    return when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def title_year(title: Column | str) -> Column:
    """Extract the year in parentheses at the end of a title, or null if there is none."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def strip_outer_quotes(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    is_quoted = (length(text) >= 2) & text.startswith('"') & text.endswith('"')
    return when(is_quoted, text.substr(lit(2), length(text) - 2)).otherwise(text)


def terms(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers, preserving order."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    # The UNICODE collation uses the root locale, so the result does not depend on the system locale.
    return transform(tokens, lambda token: lower(collate(token, "UNICODE"))).cast(
        "array<string>"
    )
