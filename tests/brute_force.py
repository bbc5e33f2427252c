"""Single-machine reference implementations of the jobs, written directly from the mathematical definitions."""

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np

from tests.samples import read_rows

Rating = tuple[int, int, float]
Vectors = dict[int, np.ndarray]


def bucket(user_id: int, movie_id: int) -> int:
    return (48271 * user_id + 69621 * movie_id + 42) ** 2 % 2147483647 % 100


def read_ratings(data_dir: str) -> list[Rating]:
    entries = (
        (user["_id"], entry)
        for user in read_rows(data_dir, "users")
        for entry in user["movies"] or []
    )
    return [
        (user_id, *entry.values())
        for user_id, entry in entries
        if entry and None not in entry.values()
    ]


def read_vectors(data_dir: str, collection: str, dimension: int) -> Vectors:
    """Read the finite vectors of length ``dimension`` from ``movie_vectors`` or the served model's rows in a factor table."""
    rows = (
        row
        for row in read_rows(data_dir, collection)
        if row.get("model_name", "als_model") == "als_model"
    )
    vectors = {
        next(iter(row.values())): np.array(row["features"] or [], float) for row in rows
    }
    return {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == dimension and np.isfinite(vector).all()
    }


def transpose_ratings(ratings: Iterable[Rating]) -> list[Rating]:
    return [(movie_id, user_id, rating) for user_id, movie_id, rating in ratings]


def solve_side(
    ratings: Iterable[Rating], fixed_factors: Vectors, reg: float = 0.1
) -> Vectors:
    """Solve regularised least squares for each row of the rating matrix, holding the column factors fixed."""
    observations_by_id = defaultdict(list)
    for row_id, column_id, rating in ratings:
        observations_by_id[row_id].append((fixed_factors[column_id], rating))
    solved_factors = {}
    for row_id, observations in observations_by_id.items():
        x, y = map(np.array, zip(*observations))
        solved_factors[row_id] = np.linalg.solve(
            x.T @ x + reg * len(observations) * np.eye(x.shape[1]), x.T @ y
        )
    return solved_factors


def run_als_iterations(
    ratings: list[Rating], movie_factors: Vectors, iterations: int, reg: float = 0.1
) -> tuple[Vectors, Vectors]:
    for _ in range(iterations):
        user_factors = solve_side(ratings, movie_factors, reg)
        movie_factors = solve_side(transpose_ratings(ratings), user_factors, reg)
    return user_factors, movie_factors


def fit_als(
    ratings: list[Rating], rank: int, iterations: int, reg: float
) -> tuple[Vectors, Vectors]:
    rng = np.random.default_rng(0)
    return run_als_iterations(
        ratings, defaultdict(lambda: rng.random(rank)), iterations, reg
    )


def compute_residuals(
    ratings: Iterable[Rating], user_factors: Vectors, movie_factors: Vectors
) -> np.ndarray:
    return np.array(
        [
            r - user_factors[u] @ movie_factors[m]
            for u, m, r in ratings
            if u in user_factors and m in movie_factors
        ]
    )


def root_mean_square(values: Iterable[float]) -> float:
    return float(np.sqrt(np.mean(np.square(list(values)))))


def top_matches(
    queries: Vectors,
    candidates: Vectors,
    k: int,
    is_allowed: Callable[[int, int], bool] = lambda query_id, candidate_id: True,
) -> list[tuple]:
    """Score all pairs and return each query's top ``k`` as (query, rank, candidate, score), ranked to nine decimals."""
    candidate_ids = sorted(candidates)
    matrix = np.array([candidates[key] for key in candidate_ids])
    matches = []
    for query_id, vector in queries.items() if candidate_ids else ():
        scores = matrix @ vector
        ranked_indices = (
            i
            for i in np.argsort(-scores.round(9), kind="stable")
            if is_allowed(query_id, candidate_ids[i])
        )
        matches += [
            (query_id, rank, candidate_ids[i], float(scores[i]))
            for rank, i in zip(range(1, k + 1), ranked_indices)
        ]
    return matches


def normalize_vectors(vectors: Vectors) -> Vectors:
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def mean_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    distances = squared_distances(points, points)
    scores = []
    for row, label in zip(distances, labels):
        n_other_members = (labels == label).sum() - 1
        intra_distance = row[labels == label].sum() / max(n_other_members, 1)
        inter_distance = min(
            row[labels == cluster].mean() for cluster in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if n_other_members and intra_distance != inter_distance
            else 0.0
        )
    return float(np.mean(scores))
