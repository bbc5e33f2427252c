"""Small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ré ßo".split()
)

# Names that collide with the operators' temporary or output columns, plus some that are tricky to reference.
CONFLICTING_COLUMN_NAMES = (
    "key found row cell measures verdicts verdicts_key numbers numbers_key rank count length part first root "
    "fingerprint label Score KEPT spans slot shard probability selected topic tokens value_0 dropped_lines odd.name"
).split()


def prose(seed: int, words: int = 120, line_words: int = 30) -> str:
    """Generate text from random words. Texts generated with different seeds share no lines."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, words, line_words)
    )


def junk(seed: int) -> str:
    """Generate low-quality text with a high symbol-to-word ratio."""
    return prose(seed).replace(" ", "### ")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_small_df(
        spark,
        [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (0, None, None, None, None),
    (1, "", "en", "web", 0),
    (2, " \t\r\n\x0b\x0c\n", "en", None, 7),
    (3, "One", None, "web", 3),
    (
        4,
        "ÉCOLE École\u00a0x \u2003 İ \u212a 😀 \x00 a\x1cb \ufeff end\r\n",
        "fr",
        "web",
        None,
    ),
    (5, prose(5), "en", "web", 1),
    (5, prose(5), "en", "web", 1),
    (5, prose(6), "de", "books", 1),
    (None, prose(7), "en", "web", 1),
    (None, prose(8), "en", "web", 1),
    (None, None, None, None, None),
    (-(2**63), prose(9), "en", "web", -1),
    (2**63 - 1, prose(9), "en", "books", 1),
    (10, prose(10, 70_000, 5_000) + " MIT License ann@example.org", "en", "books", 1),
    (11, "x" * 20_000 + " " + "7" * 20_000, "en", "web", 1),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from `EDGE_CASE_ROWS`, adding a string column for each of `CONFLICTING_COLUMN_NAMES`."""
    return create_small_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_preserves_columns(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that a transformation of `make_edge_case_documents` preserves all rows and pass-through columns.

    Each of ``output_columns`` must appear exactly once.
    """
    table = result_df.toArrow()
    passthrough_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in output_columns
    ]
    expected_columns = {
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *passthrough_columns,
        *output_columns,
    }
    assert sorted(table.column_names) == sorted(expected_columns)
    assert all(
        table[name].to_pylist() == ["extra"] * len(EDGE_CASE_ROWS)
        for name in passthrough_columns
    )
