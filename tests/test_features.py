"""Tests for feature engineering and content clustering, using synthetic descriptions with two distinct topics."""

import random

import numpy as np
import pytest

from matinee.plans import clustering, features
from matinee.sources.collections import read_collection
from tests import brute_force
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import write_collections

TOPICS = {
    "Western": "horse saloon sheriff desert cattle",
    "Space": "rocket orbit alien planet laser",
}
NUM_MOVIES = 400


@pytest.fixture(scope="module")
def topical(tmp_path_factory):
    """Write 1950 westerns (even IDs) and 2010 space films (odd IDs), plus one quoted and one null description."""
    rng = random.Random(0)

    def make_movie(movie_id):
        genre = list(TOPICS)[movie_id % 2]
        overview = " ".join(
            rng.choices([*TOPICS[genre].split(), "the", "a", "of"], k=30)
        )
        description = (
            overview,
            None,
            False,
            "en",
            f"{1950 + 60 * (movie_id % 2)}-01-01",
            10,
            5.0,
        )
        return movie_id, None, genre, None, description

    quoted_row = (
        NUM_MOVIES,
        None,
        "Western",
        None,
        ('"\\u0068orse\\nhorse unique"', "null", None, '"en"', None, None, None),
    )
    rows = [
        *map(make_movie, range(NUM_MOVIES)),
        quoted_row,
        (NUM_MOVIES + 1, None, None, None, None),
    ]
    return write_collections(tmp_path_factory.mktemp("topical"), movies_full=rows)


def test_word_vectors_predict_topic_of_held_out_movies(spark, topical, tmp_path):
    result_df = features.description_word_vectors(
        spark, topical, min_count=2, output_dir=str(tmp_path)
    )
    *topic_rows, quoted_row, no_description_row = to_sorted_rows(result_df)
    word_vectors = dict(
        to_sorted_rows(read_collection(spark, str(tmp_path), "word_vectors"))
    )
    assert quoted_row == (NUM_MOVIES, 3, 2, pytest.approx(word_vectors["horse"]))
    assert no_description_row == (NUM_MOVIES + 1, 0, 0, None)

    vectors = np.array([row[-1] for row in topic_rows])
    train, held_out = vectors[:100], vectors[100:]
    centroids = np.array([train[0::2].mean(axis=0), train[1::2].mean(axis=0)])
    predictions = brute_force.squared_distances(held_out, centroids).argmin(axis=1)
    assert (predictions == np.arange(len(held_out)) % 2).mean() >= 0.95


def test_words_meeting_min_count_get_vectors_without_broadcast(
    spark, tmp_path, as_if_large
):
    titles = [
        f"common rare{movie_id} paired{movie_id // 2}" for movie_id in range(3_000)
    ]
    source = write_collections(
        tmp_path,
        movies_full=[(i, title, None, None, None) for i, title in enumerate(titles)],
    )
    features.description_word_vectors(
        spark, source, size=4, min_count=2, passes=1, output_dir=source
    )
    word_vectors = dict(to_sorted_rows(read_collection(spark, source, "word_vectors")))
    assert set(word_vectors) == {"common", *(f"paired{pair}" for pair in range(1_500))}
    # A word that appears in every document carries no co-occurrence information.
    assert word_vectors.pop("common") == pytest.approx([0] * 4)
    assert all(
        len(vector) == 4 and np.isfinite(vector).all() and any(vector)
        for vector in word_vectors.values()
    )


def test_all_words_get_vectors_unless_min_count_is_set(spark, tmp_path):
    source = write_collections(
        tmp_path, movies_full=[(1, "only once", None, None, None)]
    )
    assert_rows(
        features.description_word_vectors(spark, source).drop("features"), [(1, 2, 2)]
    )
    assert_rows(
        features.description_word_vectors(spark, source, min_count=2), [(1, 2, 0, None)]
    )


def test_content_clusters_recover_and_summarize_topics(spark, topical, tmp_path):
    clusters = clustering.cluster_movies_by_content(
        spark, topical, k=2, output_dir=str(tmp_path)
    ).collect()
    assert sum(cluster.n_movies for cluster in clusters) == NUM_MOVIES + 2
    terms_by_cluster = {
        (*cluster.top_genres, cluster.mean_year): set(cluster.top_terms)
        for cluster in clusters
    }
    assert terms_by_cluster == {
        ("Western", 1950): set(TOPICS["Western"].split()),
        ("Space", 2010): set(TOPICS["Space"].split()),
    }
    labels = to_sorted_rows(read_collection(spark, str(tmp_path), "movie_clusters"))[
        :NUM_MOVIES
    ]
    assert len({(movie_id % 2, cluster) for movie_id, cluster in labels}) == 2


def test_genre_vocabulary_is_sorted_by_code_point(spark, tmp_path):
    source = write_collections(
        tmp_path, movies=[(1, None, "😀|a|B|a"), (2, None, "～||B"), (3, None, None)]
    )
    encoded_df = features.one_hot_genres(spark, source, output_dir=source)
    assert_rows(
        encoded_df, [(1, [1, 1, 0, 1], 3), (2, [1, 0, 1, 0], 2), (3, [0, 0, 0, 0], 0)]
    )
    assert_rows(
        read_collection(spark, source, "genre_vocabulary"),
        [("B", 1), ("a", 2), ("～", 3), ("😀", 4)],
    )


def test_assembled_vectors_can_be_clustered_and_scaling_stats_reused(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path / "out")
    feature_rows = features.assemble_movie_features(
        spark, awkward, output_dir=output_dir
    ).collect()
    scaled_values = {
        (row.movie_id, row.feature): row.scaled_value for row in feature_rows
    }
    feature_order = ("adult", "log_votes", "vote_average", "log_ratings", "mean_rating")
    vectors = {
        movie_id: [scaled_values[movie_id, name] for name in feature_order]
        for movie_id, _ in scaled_values
    }
    assert_rows(read_collection(spark, output_dir, "movie_vectors"), vectors.items())
    assert clustering.kmeans_fit(spark, output_dir, size=5).count() == len(vectors)

    vote_stats = (
        read_collection(spark, output_dir, "feature_scales")
        .where("feature = 'vote_average'")
        .first()
    )
    new_movie = (
        1,
        None,
        None,
        None,
        (*[None] * 6, vote_stats.mean + 2 * vote_stats.deviation),
    )
    new_source = write_collections(tmp_path / "later", movies_full=[new_movie])
    rescaled_df = features.assemble_movie_features(
        spark, new_source, scales_dir=output_dir
    ).where("feature = 'vote_average'")
    assert rescaled_df.first().scaled_value == pytest.approx(2)
