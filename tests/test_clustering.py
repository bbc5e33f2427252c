"""Test the clustering jobs against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from matinee.plans import clustering
from matinee.session import create_small_df
from matinee.sources.collections import read_collection
from tests import brute_force
from tests.brute_force import mean_silhouette, squared_distances
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import read_rows, write_collections

CORNER_POINTS = [(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 0.0]), (4, [10.0, 2.0])]


def collect_centres(df, size=16):
    return np.array(
        [
            center
            for _, _, center in to_sorted_rows(df.select("cluster", "dim", "center"))
        ]
    ).reshape(-1, size)


def assert_converged(points, centres):
    """Assert that moving each centre to its cluster mean reduces the k-means cost by at most 1%."""
    distances = squared_distances(points, centres)
    groups = [
        points[distances.argmin(axis=1) == cluster] for cluster in range(len(centres))
    ]
    assert (
        sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)
        >= 0.99 * distances.min(axis=1).sum()
    )


def assert_cluster_assignments(result, vectors, centres):
    points = np.array(list(vectors.values()))
    distances = squared_distances(points, centres)
    assert_rows(
        result,
        zip(vectors, distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()),
    )
    assert_converged(points, centres)


@pytest.mark.parametrize("data", ["given", "awkward"])
def test_report_fits_on_train_split_and_scores_held_out_split(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vectors = brute_force.read_vectors(data_dir, "movie_vectors", 16)
    train = np.array(
        [x for movie_id, x in vectors.items() if brute_force.bucket(0, movie_id) < 80]
    )
    held_out = np.array(
        [x for movie_id, x in vectors.items() if brute_force.bucket(0, movie_id) >= 80]
    )
    result = clustering.cluster_report(spark, data_dir)
    assert_converged(train, collect_centres(result))
    labels = squared_distances(held_out, collect_centres(result)).argmin(axis=1)
    score = mean_silhouette(held_out, labels)
    expected = [
        (cluster, len(train), len(held_out), int((labels == cluster).sum()), score)
        for cluster in (0, 1)
    ]
    assert_rows(result.drop("dim", "center").distinct(), expected)


def test_assigns_valid_vectors_to_nearest_centre(spark, awkward, tmp_path, reported):
    vectors = brute_force.read_vectors(awkward, "movie_vectors", 16)
    result = clustering.kmeans_fit(spark, awkward, k=3, output_dir=str(tmp_path))
    assert_cluster_assignments(
        result,
        vectors,
        collect_centres(read_collection(spark, str(tmp_path), "centers")),
    )
    n_invalid = len(read_rows(awkward, "movie_vectors")) - len(vectors)
    assert reported("feature vectors") == {"kept": len(vectors), "left_out": n_invalid}


def test_accepts_numeric_columns_as_features(spark, tmp_path):
    rows = [(movie_id, int(x), y) for movie_id, (x, y) in CORNER_POINTS] + [
        (5, None, 1.0)
    ]
    create_small_df(spark, rows, "movieid bigint, x int, y float").write.parquet(
        str(tmp_path / "movie_vectors.parquet")
    )
    centres = collect_centres(
        clustering.cluster_centers(spark, str(tmp_path), features=["x", "y"]), 2
    )
    assert sorted(centres.tolist()) == [[0, 1], [10, 1]]


def test_identical_vectors_produce_one_cluster_and_empty_report(spark, tmp_path):
    source = write_collections(
        tmp_path, movie_vectors=[(movie_id, [0.25] * 16) for movie_id in range(30)]
    )
    assert_rows(
        clustering.kmeans_fit(spark, source),
        [(movie_id, 0, 0.0) for movie_id in range(30)],
    )
    assert clustering.cluster_report(spark, source).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "cluster_report",
        "kmeans_fit",
        "kmeans_from_fixed_start",
        "kmeans_choose_k",
        "cluster_movies_by_content",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert getattr(clustering, job)(spark, empty).isEmpty()


@pytest.mark.parametrize("data", ["given", "awkward"])
def test_fixed_initialisation_matches_lloyds_algorithm(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = np.array(
        [
            x
            for _, x in sorted(
                brute_force.read_vectors(data_dir, "movie_vectors", 16).items()
            )
        ]
    )
    centres = points[:2]
    for n_iter in range(1, 21):
        labels, prev_centres = (
            squared_distances(points, centres).argmin(axis=1),
            centres,
        )
        centres = np.array(
            [
                points[labels == c].mean(axis=0) if c in labels else prev_centres[c]
                for c in (0, 1)
            ]
        )
        if np.linalg.norm(centres - prev_centres, axis=1).max() <= 1e-4:
            break
    expected = [
        (c, d + 1, float(x), int((labels == c).sum()), n_iter)
        for (c, d), x in np.ndenumerate(centres)
    ]
    assert_rows(clustering.kmeans_from_fixed_start(spark, data_dir), expected)


def test_accepts_custom_initial_centres_and_preserves_empty_clusters(spark, tmp_path):
    source = write_collections(tmp_path, movie_vectors=CORNER_POINTS)
    centres = {4: [1.0, 1.0], 7: [1.0, 1.0], 9: [99.0, 99.0], 12: [9.0, 3.0]}
    rows = [
        (cluster, dim, x)
        for cluster, centre in centres.items()
        for dim, x in enumerate(centre, 1)
    ]
    initial_centres = create_small_df(
        spark, rows, "cluster int, dim int, center double"
    )
    result = clustering.kmeans_from_fixed_start(
        spark, source, start=initial_centres, size=2
    )
    assert collect_centres(result, 2).tolist() == [[0, 1], [1, 1], [99, 99], [10, 1]]
    assert_rows(
        result.drop("dim", "center").distinct(),
        [(4, 2, 2), (7, 0, 2), (9, 0, 2), (12, 2, 2)],
    )


def test_assigns_points_to_custom_centres(spark, tmp_path):
    source = write_collections(tmp_path, movie_vectors=CORNER_POINTS)
    rows = [
        ("west", [0.0, 1.0]),
        ("far east", [11.0, 0.0]),
        ("east", [9.0, 0.0]),
        ("broken", [None, 0.0]),
    ]
    centres = create_small_df(spark, rows, "label string, features array<float>")
    labelled = clustering.kmeans_assign(spark, source, centres=centres, size=2).drop(
        "own_genre"
    )
    assert_rows(
        labelled,
        [(1, "west", 1.0), (2, "west", 1.0), (3, "east", 1.0), (4, "east", 5.0)],
    )
    assert_rows(
        clustering.kmeans_assign(spark, source, size=2),
        [(movie_id, None, None, None) for movie_id, _ in CORNER_POINTS],
    )


def test_labels_and_silhouettes_are_translation_invariant(spark, tmp_path):
    groups = np.arange(200) % 3
    points = (
        np.random.default_rng(0).integers(64, size=(200, 16)) / 64 + groups[:, None] / 4
    )
    centres = np.array([points[groups == group].mean(axis=0) for group in range(3)])
    source = write_collections(
        tmp_path,
        movies=[(movie_id, None, str(group)) for movie_id, group in enumerate(groups)],
        movie_vectors=list(enumerate((points + 1e8).tolist())),
    )
    expected_labels = (
        squared_distances(points, centres).argmin(axis=1).astype(str).tolist()
    )
    assert_rows(
        clustering.kmeans_assign(spark, source).select("movie_id", "nearest_genre"),
        enumerate(expected_labels),
    )
    assert clustering.silhouette(spark, source).first().overall == pytest.approx(
        mean_silhouette(points, groups)
    )


def test_silhouette_is_zero_for_identical_vectors(spark, tmp_path):
    movies = [(movie_id, None, "A" if movie_id < 3 else "B") for movie_id in range(10)]
    source = write_collections(
        tmp_path,
        movies=movies,
        movie_vectors=[(movie_id, [0.1] * 16) for movie_id in range(10)],
    )
    assert_rows(
        clustering.silhouette(spark, source), [("A", 3, 0.0, 0.0), ("B", 7, 0.0, 0.0)]
    )


def test_selects_k_by_silhouette_over_all_points(spark, given):
    points = np.array(
        list(brute_force.read_vectors(given, "movie_vectors", 16).values())
    )
    rows = clustering.kmeans_choose_k(spark, given).collect()
    assert [row[:2] for row in rows] == [
        (k, cluster) for k in range(2, 9) for cluster in range(k)
    ]
    for k in range(2, 9):
        rows_for_k = [row for row in rows if row.k == k]
        centres = np.array([row.center for row in rows_for_k])
        assert_converged(points, centres)
        distances = squared_distances(points, centres)
        labels = distances.argmin(axis=1)
        assert [row.n_points for row in rows_for_k] == np.bincount(labels).tolist()
        assert [row.cost for row in rows_for_k] == pytest.approx(
            np.bincount(labels, distances.min(axis=1))
        )
        assert [row.silhouette for row in rows_for_k] == pytest.approx(
            [mean_silhouette(points, labels)] * k
        )
    assert {row.k for row in rows if row.is_best} == {
        max(rows, key=lambda row: row.silhouette).k
    }


def test_supports_k_up_to_distinct_point_count_on_skewed_data(spark, tmp_path):
    values = [0.0] * 300 + [1e-3, 1.0, 1e3, 1e6]
    source = write_collections(
        tmp_path, movie_vectors=[(movie_id, [x]) for movie_id, x in enumerate(values)]
    )
    rows = clustering.kmeans_choose_k(
        spark, source, candidates=[5, 6], size=1
    ).collect()
    assert sorted((row.k, *row.center) for row in rows) == [
        (5, x) for x in sorted(set(values))
    ]


def test_user_clustering_writes_centres_and_segment_demographics(
    spark, awkward, tmp_path
):
    result = clustering.cluster_users_by_taste(spark, awkward, output_dir=str(tmp_path))
    users = {row["_id"]: row for row in read_rows(awkward, "users")}
    vectors = {
        key: x
        for key, x in brute_force.read_vectors(awkward, "user_factors", 10).items()
        if key in users
    }
    centres = collect_centres(read_collection(spark, str(tmp_path), "centers"), 10)
    assert_cluster_assignments(
        result.select("user_id", "cluster", "squared_distance"), vectors, centres
    )

    counts = Counter()
    for row in result.collect():
        counts[row.cluster, "all", None] += 1
        for column in ("gender", "age", "occupation"):
            assert row[column] == users[row.user_id][column]
            counts[
                row.cluster, column, None if row[column] is None else str(row[column])
            ] += 1
    assert_rows(
        read_collection(spark, str(tmp_path), "segments"),
        [(*key, n) for key, n in counts.items()],
    )
