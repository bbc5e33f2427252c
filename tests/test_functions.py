"""Edge case tests for column expressions. The malformed JSON inputs are synthetic."""

import math
from datetime import date, datetime, timezone
from itertools import product

from pyspark.sql.functions import col

from matinee.functions import dates, folds, strict_json, text, vectors
from matinee.session import create_small_df
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import EXTREME_IDS


def assert_expression_results(spark, data_type, expression, cases):
    df = create_small_df(
        spark,
        [(i, value) for i, (value, _) in enumerate(cases)],
        f"at int, value {data_type}",
    )
    assert_rows(
        df.select("at", expression),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_rating_bucket_is_exact_for_extreme_ids(spark):
    pairs = list(product([*EXTREME_IDS, 2**31 - 1, 77], repeat=2))
    df = create_small_df(spark, pairs, "user bigint, movie bigint")
    result_df = df.withColumn("bucket", folds.rating_bucket(df.user, df.movie))
    assert_rows(result_df, [(*pair, brute_force.bucket(*pair)) for pair in pairs])


def test_is_valid_vector_requires_expected_size_and_finite_elements(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    cases = [([0.0, -1e300], True), *((vector, False) for vector in invalid)]
    assert_expression_results(
        spark, "array<double>", vectors.is_valid_vector("value", 2), cases
    )


def test_parse_external_id_accepts_only_ascii_digits_with_optional_space_padding(spark):
    invalid = [
        None,
        "",
        " ",
        "-1",
        "+1",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "9" * 19,
    ]
    cases = [
        (" 007 ", 7),
        ("9" * 18, 10**18 - 1),
        *((value, None) for value in invalid),
    ]
    assert_expression_results(
        spark, "string", text.parse_external_id(col("value")), cases
    )


def test_text_is_tokenized_before_lowercasing(spark):
    cases = [
        ("İSTANBUL's 2nd_½", ["i̇stanbul", "s", "2nd", "½"]),
        ("éa 🎬", ["e", "a"]),
        ("", []),
    ]
    assert_expression_results(spark, "string", text.terms(col("value")), cases)


def test_to_utc_date_handles_day_boundaries_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 29, 23, 30),
        datetime(2024, 3, 1),
    ]
    cases = [
        (timestamp.replace(tzinfo=timezone.utc), timestamp.date())
        for timestamp in timestamps
    ]
    assert_expression_results(
        spark, "timestamp", dates.to_utc_date(col("value")), cases
    )


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    invalid = [
        "1900-02-29",
        "0000-01-01",
        "2001-1-01",
        "2001-01-01T00",
        "+2001-01-01",
        "2001-13-01",
    ]
    cases = [
        ("0001-01-01", date(1, 1, 1)),
        ("1582-10-10", date(1582, 10, 10)),
        *((x, None) for x in invalid),
    ]
    assert_expression_results(
        spark, "string", dates.parse_iso_date(col("value")), cases
    )


def test_parse_object_requires_exactly_one_valid_json_object(spark):
    invalid = [
        None,
        "",
        "null",
        '[{"n": 1}]',
        '{"n": 1} x',
        '{"n": 1},{"n": 2}',
        '{"n": 1}]}',
        '{"n": 1},{"_seal": "0"}]}',
        '{"n": 1,}',
        "{'n': 1}",
        '{"n": 01}',
        '{"n": 1e0}',
        '{"n": "1"}',
        '{"n": 1, "x": NaN}',
        '{"n": 1, "x": "tab\there"}',
    ]
    cases = [
        (' {"n": 1}\n', 1),
        ('{"n": 1, "n": 2}', 2),
        ('{"\\u006e": 3}', 3),
        *((x, None) for x in invalid),
    ]
    assert_expression_results(
        spark, "string", strict_json.parse_object(col("value"), "n int")["n"], cases
    )


def test_string_literal_is_decoded_once_regardless_of_length(spark):
    unchanged = [
        '"a" ',
        '"a", "b"',
        '"\\x"',
        '"line\nbreak"',
        '"',
        "plain",
        "NULL",
        None,
    ]
    long_literal = ('"' + "a\\n" * 200_000 + '"', "a\n" * 200_000)
    decoded = [
        ('"\\"a\\""', '"a"'),
        ('"\\ud83c\\udfac"', "🎬"),
        ('""', ""),
        ('"null"', "null"),
        ("null", None),
    ]
    assert_expression_results(
        spark,
        "string",
        strict_json.decode_literal(col("value")),
        [*decoded, long_literal, *zip(unchanged, unchanged)],
    )
