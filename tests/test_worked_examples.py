"""Tests against hand-computed results for a synthetic dataset of three users and five movies."""

import logging
import math
from datetime import date

import pytest

from matinee.jobs import JOBS
from tests.compare import assert_rows
from tests.samples import timestamp_at, write_collections

SQRT_HALF = math.sqrt(0.5)
RANK_2_DISCOUNT = 1 / math.log2(3)


def make_padded_vector(x, y, size=10):
    return [x, y, *[0] * (size - 2)]


@pytest.fixture(scope="module")
def service(tmp_path_factory):
    """Write the sample dataset, in which movies 10 to 40 have two entries each and movie 50 has one.

    The model has no valid factors for user 3 or movie 40. Its predicted ratings are:

    user 1:  10: 2   20: 1   30: 3   50: 10
    user 2:  10: 1   20: 3   30: 4   50: 15
    """
    factors_by_movie = {
        10: (1, 0),
        20: (0, 1),
        30: (1, 1),
        40: (math.nan, 1),
        50: (3, 4),
    }
    events = [
        (1, 10, 5, 0),
        (1, 50, 4, 0),
        (1, 20, 1, 0),
        (2, 10, 4, 0),
        (3, 30, 5, 0),
        (3, 40, None, 24),
    ]
    return write_collections(
        tmp_path_factory.mktemp("service"),
        users=[
            (1, "F", 30, "cook", [(10, 5), (20, 2), (40, 4), (50, 4)]),
            (2, "M", 30, None, [(10, 3), (30, 4), (30, None)]),
            (3, "F", None, "cook", [(20, 4), (40, 5), None]),
        ],
        movies=[
            (10, "Ten", "Drama"),
            (20, "Twenty", "Drama|Farce"),
            (30, "Thirty", "Farce"),
            (40, "Forty", "Drama"),
        ],
        movies_id=[
            (10, "1"),
            (10, "2"),
            (10, "2"),
            (20, ""),
            (30, "3"),
            (40, "4"),
            (50, "5"),
        ],
        movies_full=[
            (10, "Ten", "Drama", "2", ("sea", *[None] * 6)),
            (20, "Twenty", "Drama", None, ("sea sky", *[None] * 6)),
            (30, "Thirty", "Farce", "03", ("sky", *[None] * 6)),
            (50, None, None, "5", None),
        ],
        rating_events=[
            (event_id, *event, timestamp_at(hour), timestamp_at(hour))
            for event_id, (*event, hour) in enumerate(events)
        ]
        * 2,
        user_requests=[
            (1, 1, timestamp_at(0)),
            (2, 3, timestamp_at(0)),
            (3, None, timestamp_at(0)),
        ],
        saved_models=[
            ("als_model", 10, 4, 0.1),
            ("trial_b", 7, 5, 0.2),
            ("empty", 2),
            ("half", 2),
        ],
        user_factors=[
            (1, "als_model", make_padded_vector(2, 1)),
            (2, "als_model", make_padded_vector(1, 3)),
            (1, "trial_b", make_padded_vector(1, 0, 7)),
            (1, "half", [1, 1]),
        ],
        movie_factors=[
            *(
                (movie, "als_model", make_padded_vector(*factors))
                for movie, factors in factors_by_movie.items()
            ),
            (10, "trial_b", make_padded_vector(5, 0, 7)),
            (20, "trial_b", make_padded_vector(3, 0, 7)),
            (10, "stray", [1]),
        ],
    )


TOP_ONE, TOP_TWO = ({"threshold": 1, "length": length} for length in (1, 2))

# IDF weights: each title occurs in one of the four documents, and the other two terms occur in two each.
RARE, SHARED = math.log(5 / 2), math.log(5 / 3)
ONE_SHARED_WORD_SIMILARITY = (
    SHARED**2 / math.hypot(RARE, SHARED) / math.hypot(RARE, SHARED, SHARED)
)


def test_actual_vs_predicted_reports_scored_and_dropped_counts(
    spark, service, reported
):
    expected = [
        (1, 10, 5, 2.0),
        (1, 20, 2, 1.0),
        (1, 50, 4, 10.0),
        (2, 10, 3, 1.0),
        (2, 30, 4, 4.0),
    ]
    assert_rows(JOBS["actual_vs_predicted"](spark, service), expected)
    assert (
        reported("predictions")["n_scored"],
        reported("predictions")["n_dropped"],
    ) == (5, 3)


def test_ranking_metrics_reports_per_user_values_and_means(spark, service, reported):
    ndcg = RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT)
    assert_rows(
        JOBS["ranking_metrics"](spark, service, **TOP_TWO),
        [(1, 2, 1, 0.5, 0.5, ndcg), (2, 1, 0, 0, 0, 0)],
    )
    assert list(reported("mean list quality").values()) == pytest.approx(
        [0.25, 0.25, ndcg / 2]
    )


def test_profile_logs_schemas_and_previews(spark, given, caplog):
    caplog.set_level(logging.INFO, "matinee")
    JOBS["profile_users_and_movies"](spark, given)
    line_counts = {
        title: len(lines)
        for title, *lines in (message.split("\n") for message in caplog.messages)
    }
    assert {"schema of users:", "schema of movies:"} <= set(line_counts)
    row_counts = {
        name: line_counts[f"preview of {name}:"] - 1
        for name in ("users", "movies", "ratings", "genres")
    }
    assert row_counts == {"users": 30, "movies": 30, "ratings": 20, "genres": 20}
