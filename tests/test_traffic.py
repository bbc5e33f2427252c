"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from matinee.plans import insights
from matinee.plans.common_sql import build_statement
from tests.compare import query_duckdb, to_sorted_rows

pytestmark = pytest.mark.parametrize("data", ["given", "awkward", "empty"])


def test_approx_distinct_raters_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_sql = build_statement("""
        SELECT genre, date_trunc('month', received_day)::DATE AS month_start, count(DISTINCT user_id)
        FROM events JOIN movie_genres USING (movie_id) WHERE user_id IS NOT NULL
        GROUP BY genre, ROLLUP (month_start)
    """)
    actual = to_sorted_rows(insights.approx_distinct_raters(spark, data_dir))
    expected = to_sorted_rows(query_duckdb(data_dir, exact_sql))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    exact_sql = build_statement("""
        SELECT measure, list(value ORDER BY value) FROM (
            SELECT 'entries_per_user' AS measure, coalesce(len(movies), 0) AS value FROM users
            UNION ALL SELECT 'entries_per_movie', count(*) FROM entries WHERE movie_id IS NOT NULL GROUP BY movie_id
            UNION ALL SELECT 'delay_seconds', floor((epoch_us(received_at) - epoch_us(rated_at)) / 1e6)::BIGINT
                      FROM events WHERE rated_at IS NOT NULL)
        GROUP BY measure
    """)
    values = dict(to_sorted_rows(query_duckdb(data_dir, exact_sql)))
    actual = to_sorted_rows(insights.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, pct) for name in values for pct in (1, 10, 25, 50, 75, 90, 99)
    ]
    for measure, pct, count, value in actual:
        min_rank = bisect_left(values[measure], value) + 1
        max_rank = bisect_right(values[measure], value)
        tolerance = 0.002 * count + 1
        assert count == len(values[measure])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance
