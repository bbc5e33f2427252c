"""Sample collections for the tests. All data is synthetic, including the deliberately malformed text."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_DESCRIPTION_TYPE = pa.struct(
    {
        "overview": _TEXT,
        "tag_line": _TEXT,
        "adult": pa.bool_(),
        "original_language": _TEXT,
        "release_date": _TEXT,
        "vote_count": _INT,
        "vote_average": pa.float64(),
    }
)
_RATING_ENTRIES_TYPE = pa.list_(pa.struct({"movieid": _ID, "rating": _INT}))
_COLLECTION_COLUMNS = {
    "users": dict(
        _id=_ID, gender=_TEXT, age=_INT, occupation=_TEXT, movies=_RATING_ENTRIES_TYPE
    ),
    "movies": dict(_id=_ID, title=_TEXT, genres=_TEXT),
    "movies_id": dict(movieid=_ID, tmdbid=_TEXT),
    "movies_full": dict(
        _id=_ID, title=_TEXT, genres=_TEXT, tmdbid=_TEXT, description=_DESCRIPTION_TYPE
    ),
    "movie_payloads": dict(
        fetch_id=_ID, tmdb_id=_ID, fetched_at=_TIME, http_status=_INT, payload=_TEXT
    ),
    "rating_events": dict(
        event_id=_ID,
        userid=_ID,
        movieid=_ID,
        rating=_INT,
        rated_at=_TIME,
        received_at=_TIME,
    ),
    "user_docs": dict(line_id=_ID, exported_at=_TIME, doc=_TEXT),
    "user_requests": dict(request_id=_ID, userid=_ID, requested_at=_TIME),
    "saved_models": dict(
        model_name=_TEXT,
        model_rank=_INT,
        num_iter=_INT,
        reg_lambda=pa.float64(),
        saved_at=_TIME,
    ),
    "user_factors": dict(userid=_ID, model_name=_TEXT, features=pa.list_(pa.float32())),
    "movie_factors": dict(
        movieid=_ID, model_name=_TEXT, features=pa.list_(pa.float32())
    ),
    "movie_vectors": dict(movieid=_ID, features=pa.list_(pa.float64())),
}

EXTREME_IDS = [-(2**63), -5, 0, 2**32 + 1, 2**63 - 1]
HEAVY_USER_ID = 1
POPULAR_MOVIE_ID = 1


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2024-01-31 00:00 UTC."""
    return datetime(2024, 1, 31, tzinfo=timezone.utc) + timedelta(hours=hours)


def write_rows(path: Path, collection: str, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file using the schema of ``collection``."""
    columns = _COLLECTION_COLUMNS[collection]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_collections(folder: Path, **rows: list[tuple]) -> str:
    """Write each collection as a directory with one Parquet file. Omitted collections are written empty."""
    for name in _COLLECTION_COLUMNS:
        write_rows(
            folder / f"{name}.parquet" / "first.parquet", name, rows.get(name, [])
        )
    return str(folder)


def read_rows(folder: str, collection: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{collection}.parquet")).to_pylist()


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every collection. Vector elements are multiples of 0.5, so exact score ties are common."""
    rng = random.Random(7)
    user_ids = [*EXTREME_IDS, *range(1, 130)]
    movie_ids = [*EXTREME_IDS, *range(1, 90)]
    genres = [None, "", "|", "A", "A|B", "B||B|", " A|a", "É|Z|😀|～", "|C"]
    titles = [
        None,
        "",
        "Plain",
        "Dated (1999)",
        "Padded (2001)  ",
        "Odd (١٩٩٩)",
        "Broken (1999)\n",
        "(0000)",
    ]
    tmdb_ids = [
        None,
        "",
        " ",
        "n/a",
        "5.0",
        "1" * 19,
        "7\n",
        " 3 ",
        "003",
        *map(str, range(1, 25)),
    ]
    return {
        "users": _make_users(rng, user_ids, movie_ids),
        "movies": [
            (movie_id, rng.choice(titles), rng.choice(genres))
            for movie_id in movie_ids[:-6]
        ],
        "movies_id": [
            (rng.choice([None, 999, *movie_ids]), rng.choice(tmdb_ids))
            for _ in range(110)
        ]
        + [(2, "2")] * 60,
        "movies_full": [
            (
                movie_id,
                rng.choice(titles),
                rng.choice(genres),
                rng.choice(tmdb_ids),
                _make_description(rng),
            )
            for movie_id in [998, *movie_ids[2:75]]
        ],
        "movie_payloads": _make_payloads(rng),
        "rating_events": _make_events(rng, user_ids, movie_ids),
        "user_docs": _make_user_docs(rng, user_ids),
        "user_requests": _with_duplicates(
            rng,
            [
                (
                    request_id,
                    rng.choice(
                        [HEAVY_USER_ID, rng.choice([None, 777, 888, *user_ids])]
                    ),
                    timestamp_at(rng.randrange(300)),
                )
                for request_id in range(120)
            ],
        ),
        "saved_models": [
            ("als_model", 10, 10, 0.1, timestamp_at(0)),
            ("trial_b", 7, None, None, None),
            ("one_sided", 2, 4, 0.01, None),
            ("hollow", 3, 4, 0.01, None),
        ],
        "user_factors": [
            *_make_factors(rng, [*user_ids, 777]),
            (1, "one_sided", [1, 2]),
            (1, "stray", []),
        ],
        "movie_factors": [
            *_make_factors(rng, [*movie_ids, 999]),
            (1, "one_sided", [1]),
            (1, "stray", [None]),
        ],
        "movie_vectors": [(movie_id, _make_vector(rng, 16)) for movie_id in movie_ids]
        + [(997, None), (998, [])],
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _make_users(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    def make_ratings(user_id: int) -> list:
        fraction = 0.1 if user_id == HEAVY_USER_ID else rng.choice([0.5, 0.9, 0.9, 1.0])
        rated_ids = (
            [movie_id for movie_id in movie_ids if rng.random() < fraction]
            + rng.sample(movie_ids, 5)
            + [None]
        )
        return [
            (movie_id, rng.choice([None, -1, 10, *range(1, 6), *range(1, 6)]))
            for movie_id in rated_ids
        ] + [None]

    def make_profile() -> tuple:
        ages = [None, -1, 9, 10, 1987]
        occupations = [None, "", "cook", "Cook ", "café", "café"]
        return (
            rng.choice([None, "F", "M", "f"]),
            rng.choice(ages),
            rng.choice(occupations),
        )

    threshold_ratings = [(500, 5)] * 100 + [(501, None)] * 101 + [(502, 4)] * 99
    edge_cases = {200: None, 201: [], 202: [None], 203: threshold_ratings}
    return [
        (user_id, *make_profile(), ratings)
        for user_id, ratings in (
            {u: make_ratings(u) for u in user_ids} | edge_cases
        ).items()
    ]


def _make_description(rng: random.Random) -> tuple | None:
    texts = [
        None,
        "",
        '""',
        "null",
        " \t\n",
        '" "',
        '"a\\n\\u00e9 \\"b\\""',
        '"cut',
        '"a" "b"',
        "Ünï 2nd über-ÜBER",
    ]
    dates = [
        None,
        "",
        "null",
        '"null"',
        '"2001-02-03"',
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "1582-10-10",
    ]
    fields = (
        rng.choice(texts),
        rng.choice(texts),
        rng.choice([None, True, False]),
        rng.choice([None, "", "en", '"en"', '"', "null"]),
        rng.choice([*dates, "2001-2-3", " 2001-02-03", "2001-02-03\n", '"']),
        rng.choice([None, -1, 0, 3, 2**31 - 1]),
        rng.choice([None, math.nan, math.inf, 0.0, 5.5, 7.25]),
    )
    return fields if rng.random() < 0.9 else None


def _make_payloads(rng: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "[]",
        "{}",
        "null",
        "<html>",
        '{"overview": "cut',
        '{"overview": "a"} trailing',
        '{"adult": "no"}',
        '{"vote_count": 1.0}',
        '{"vote_count": 2147483648}',
        '{"vote_average": "NaN"}',
        '{"series": {"overview": "inner", "adult": 5}, "tagline": ""}',
        '{"overview": {"b": 1, "a": [true]}, "tagline": 5, "vote_average": 7, "release_date": null}',
        '{"overview": "caf\\u00e9", "adult": true, "original_language": "fr", "vote_count": -3}',
    ]
    statuses = [200, 200, 200, 404, None]
    responses = [
        (
            fetch_id,
            rng.randrange(1, 22),
            timestamp_at(rng.randrange(3)),
            rng.choice(statuses),
            rng.choice(bodies),
        )
        for fetch_id in range(90)
    ]
    return _with_duplicates(rng, responses)


def _make_events(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    def make_event(event_id: int) -> tuple:
        received_hour = rng.randrange(300)
        delay_hours = rng.choice([None, -2, 0, 0, 24, 24.001, 100])
        user_id = rng.choice(
            [HEAVY_USER_ID, rng.choice([None, 777, 888]), *rng.sample(user_ids, 2)]
        )
        movie_id = rng.choice(
            [
                POPULAR_MOVIE_ID,
                rng.choice([None, 500, 502, 999]),
                *rng.sample(movie_ids, 2),
            ]
        )
        rated_at = (
            None if delay_hours is None else timestamp_at(received_hour - delay_hours)
        )
        return (
            event_id,
            user_id,
            movie_id,
            rng.choice([None, 0, *range(1, 6)]),
            rated_at,
            timestamp_at(received_hour),
        )

    return _with_duplicates(
        rng, [make_event(event_id) for event_id in [*EXTREME_IDS, *range(1, 900)]]
    )


def _make_user_docs(rng: random.Random, user_ids: list[int]) -> list[tuple]:
    malformed = [
        None,
        "",
        "[]",
        "7",
        '{"_id": 1',
        '{"_id": 1} {"_id": 2}',
        "{}",
        '{"_id": null, "age": 3}',
    ]
    mistyped = [
        '{"_id": "1"}',
        '{"_id": 1.0}',
        '{"age": "x"}',
        '{"_id": 1, "gender": 5}',
        '{"_id": 1, "movies": {}}',
    ]
    rating_lists = [
        None,
        [],
        [None],
        [{}],
        [{"movieid": 2**40, "rating": 2**31 - 1}] * 2,
        [{"rating": 2.5}],
        [3],
    ]
    well_formed = [
        json.dumps(
            {
                "_id": rng.choice([*user_ids[:12], 600, 601]),
                "gender": rng.choice([None, "É"]),
                "movies": ratings,
            }
        )
        for ratings in rating_lists * 6
    ]
    with_extra_fields = [
        '{"_id": 602, "Age": "x", "settings": {"tags": [["a"], [], 1.5, true]}}'
    ]
    return [
        (line_id, timestamp_at(rng.randrange(2)), doc)
        for line_id, doc in enumerate(
            malformed + mistyped + well_formed + with_extra_fields
        )
    ]


def _make_vector(rng: random.Random, size: int) -> list:
    valid = [rng.randrange(-2, 3) / 2 for _ in range(size)]
    invalid_vectors = [
        valid[1:],
        [None, *valid[1:]],
        [math.nan, *valid[1:]],
        [-math.inf, *valid[1:]],
    ]
    return rng.choices(
        [valid, [0.0] * size, [0.5] * size, rng.choice(invalid_vectors)], [14, 1, 4, 1]
    )[0]


def _make_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    sampled_ids = [key for key in ids if key != HEAVY_USER_ID and rng.random() < 0.95]
    rows = [
        (key, name, _make_vector(rng, size))
        for name, size in (("als_model", 10), ("trial_b", 7))
        for key in sampled_ids
    ]
    return [*rows, (HEAVY_USER_ID, "als_model", [1.0, -0.5] * 5)]
