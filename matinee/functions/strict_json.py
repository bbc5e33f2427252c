"""Column expressions for strict, standards-compliant JSON parsing.

Spark's parser ignores trailing content after the first value and accepts an array where an object is
expected. `parse_object` rejects both by parsing the text as the first of two array elements. The second is
a sentinel holding a hash of the text, which only ends up in that position if the text was exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    nullif,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_STRING_LITERAL = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'


def parse_object(text: Column, fields: str = "") -> Column:
    """Parse a single JSON object into a struct of the DDL ``fields``. Return null if invalid or on a type mismatch.

    Integer fields reject fractions, exponents and quoted numbers. A string field accepts any value, as
    compact JSON text; for strict typing, declare it ``variant`` and check it with `is_string_or_null`.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    item_schema = ", ".join(filter(None, [fields, "_seal string"]))
    parsed = from_json(
        wrapped, f"items array<struct<{item_schema}>>, misfit string", _OPTIONS
    )

    def unwrap(result: Column) -> Column:
        items = result["items"]
        is_valid = (
            result["misfit"].isNull()
            & (array_size(items) == 2)
            & (get(items, 1)["_seal"] == sentinel)
        )
        return when(is_valid, get(items, 0))

    # Bind the result to a lambda variable so the text is parsed only once, however many fields are read.
    return get(transform(array(parsed), unwrap), 0)


def is_string_or_null(value: Column) -> Column:
    """Return whether a variant is SQL null, JSON null or a JSON string."""
    return value.isNull() | schema_of_variant(value).isin("VOID", "STRING")


def decode_literal(text: Column) -> Column:
    """Decode the text if it is ``null`` or exactly one JSON string literal; otherwise return it unchanged."""
    decoded = get(from_json(concat(lit("["), text, lit("]")), "array<string>"), 0)
    return when(text.rlike(_STRING_LITERAL), decoded).otherwise(
        nullif(text, lit("null"))
    )
