"""Jobs that cluster movies and users and evaluate the clusters.

Distances are Euclidean. ``features`` names an array column of length ``size`` or a list of numeric columns.
Rows without a finite vector of that length are dropped, and the dropped row count is logged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee import defaults
from matinee.functions.folds import TEST_START, movie_bucket
from matinee.functions.text import first_genre
from matinee.operators import clustering, content, labelling
from matinee.operators.catalog import select_catalogue
from matinee.operators.clustering import KMeansSettings
from matinee.operators.factors import coordinates
from matinee.operators.profiling import count_values
from matinee.operators.segments import DEMOGRAPHICS, SEGMENT_COLUMNS, explode_segments
from matinee.session import map_concurrently, create_small_df
from matinee.sources.collections import Source, read_as_stored, read_collection
from matinee.sources.models import SERVED_MODEL, ModelRef, read_model
from matinee.sources.scratch import materialize, resolve_output_folder
from matinee.sources.tables import deliver

Features = str | Sequence[str]

_CONCURRENT_FITS = 4


def _read_movie_points(
    spark: SparkSession, source: Source, features: Features, size: int
) -> DataFrame:
    read_fn = read_collection if features == "features" else read_as_stored
    vectors = read_fn(spark, source, "movie_vectors").withColumnRenamed(
        "movieid", "movie_id"
    )
    return clustering.materialise_valid_points(vectors, features, size).select(
        "movie_id", "features"
    )


def _read_points_with_first_genre(
    spark: SparkSession, source: Source, size: int
) -> DataFrame:
    movies = select_catalogue(read_collection(spark, source, "movies"))
    labels = movies.select("movie_id", first_genre("genres").alias("label"))
    return _read_movie_points(spark, source, "features", size).join(
        labels, "movie_id", "left"
    )


def cluster_report(
    spark: SparkSession,
    source: Source,
    *,
    features: Features = "features",
    size: int = defaults.CONTENT_DIMENSIONS,
    k: int = defaults.CLUSTERS,
    seed: int = defaults.CLUSTER_SEED,
) -> DataFrame:
    """Fit k-means on 80% of the movie vectors; report the centres and the silhouette score on the held-out 20%.

    Returns one row per cluster and dimension, or no rows if there are fewer than two distinct training points.
    """
    points = _read_movie_points(spark, source, features, size)
    is_train = movie_bucket(col("movie_id")) < TEST_START
    centres = clustering.fit_centres(points.where(is_train), KMeansSettings(k, seed))
    rows = []
    if len(centres) > 1:
        n_train = points.where(is_train).count()
        sizes, _, score = clustering.evaluate_clustering(
            points.where(~is_train), centres
        )
        rows = [
            [i, centre, n_train, sum(sizes), sizes[i], score]
            for i, centre in enumerate(centres)
        ]
    count_fields = "n_train bigint, n_test bigint, n_assigned bigint"
    report = create_small_df(
        spark,
        rows,
        f"cluster int, centre array<double>, {count_fields}, silhouette double",
    )
    return coordinates(report, "centre", "center")


def kmeans_fit(
    spark: SparkSession,
    source: Source,
    *,
    features: Features = "features",
    size: int = defaults.CONTENT_DIMENSIONS,
    k: int = defaults.CLUSTERS,
    seed: int = defaults.CLUSTER_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on all movie vectors and return the cluster assignments. Writes the centres to ``centers``."""
    points = _read_movie_points(spark, source, features, size)
    centres = clustering.fit_centres(points, KMeansSettings(k, seed))
    deliver(
        clustering.centres_to_table(spark, centres),
        f"{resolve_output_folder(spark, output_dir, 'kmeans_fit')}/centers",
    )
    return clustering.assign_clusters(points, centres).drop("features")


def cluster_centers(
    spark: SparkSession,
    source: Source,
    *,
    features: Features = "features",
    size: int = defaults.CONTENT_DIMENSIONS,
    k: int = defaults.CLUSTERS,
    seed: int = defaults.CLUSTER_SEED,
) -> DataFrame:
    """Fit k-means on all movie vectors and return only the centres, one row per coordinate."""
    centres = clustering.fit_centres(
        _read_movie_points(spark, source, features, size), KMeansSettings(k, seed)
    )
    return clustering.centres_to_table(spark, centres)


def kmeans_from_fixed_start(
    spark: SparkSession,
    source: Source,
    *,
    start: DataFrame | None = None,
    size: int = defaults.CONTENT_DIMENSIONS,
    iterations: int = defaults.CLUSTER_ITERATIONS,
    tolerance: float = defaults.CLUSTER_TOLERANCE,
) -> DataFrame:
    """Run k-means from the given initial centres, so that a run can be resumed or reproduced anywhere.

    ``start`` has the columns ``cluster``, ``dim`` and ``center``, as in this job's output. The initial centres
    default to the vectors of the two movies with the smallest ids.
    """
    points = _read_movie_points(spark, source, "features", size)
    if start is None:
        first_rows = points.orderBy("movie_id").take(defaults.CLUSTERS)
        centres = (
            dict(enumerate(row.features for row in first_rows))
            if len(first_rows) == defaults.CLUSTERS
            else {}
        )
    else:
        centres = clustering.centres_from_table(start, size)
    result = clustering.refine_centres(
        points, list(centres.values()), iterations, tolerance
    )
    rows = [
        [*cluster, result.passes]
        for cluster in zip(centres, result.centres, result.sizes)
    ]
    report = create_small_df(
        spark, rows, "cluster int, centre array<double>, n_points bigint, rounds int"
    )
    return coordinates(report, "centre", "center")


def kmeans_choose_k(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Sequence[int] = range(2, 9),
    features: Features = "features",
    size: int = defaults.CONTENT_DIMENSIONS,
    seed: int = defaults.CLUSTER_SEED,
) -> DataFrame:
    """Fit k-means for each candidate k and flag the one with the highest silhouette score.

    Ties go to the smallest k. Any k greater than the number of distinct points is skipped.
    """
    points = _read_movie_points(spark, source, features, size)

    def evaluate_k(k: int) -> list[list]:
        centres = clustering.fit_centres(points, KMeansSettings(k, seed))
        if len(centres) < k:
            return []
        sizes, costs, score = clustering.evaluate_clustering(points, centres)
        return [
            [k, i, centre, sizes[i], costs[i], score]
            for i, centre in enumerate(centres)
        ]

    rows = [
        row
        for result in map_concurrently(
            spark, evaluate_k, sorted(candidates), _CONCURRENT_FITS
        )
        for row in result
    ]
    scores = {k: score for k, *_, score in rows if score is not None}
    best_k = max(scores, key=scores.get, default=None)
    schema = "k int, cluster int, center array<double>, n_points bigint, cost double, silhouette double"
    return create_small_df(spark, rows, schema).withColumn(
        "is_best", col("k").eqNullSafe(best_k)
    )


def kmeans_assign(
    spark: SparkSession,
    source: Source,
    *,
    centres: DataFrame | None = None,
    size: int = defaults.CONTENT_DIMENSIONS,
) -> DataFrame:
    """Assign each movie vector to the nearest of ``centres``, a DataFrame of ``label`` and ``features``.

    Defaults to the centroids of the movies grouped by first genre, which suggests a genre for movies without one.
    """
    points = _read_points_with_first_genre(spark, source, size)
    centres = labelling.compute_centroids(points, size) if centres is None else centres
    labelled = labelling.assign_nearest_labels(points, centres, "movie_id", size)
    return labelled.withColumnsRenamed(
        {"label": "own_genre", "nearest": "nearest_genre"}
    )


def silhouette(
    spark: SparkSession, source: Source, *, size: int = defaults.CONTENT_DIMENSIONS
) -> DataFrame:
    """Compute per-genre and overall silhouette scores over all movie vectors, using the first genre as the label."""
    scores = labelling.compute_silhouette_scores(
        _read_points_with_first_genre(spark, source, size), "movie_id", size
    )
    return scores.withColumnRenamed("label", "genre")


def cluster_users_by_taste(
    spark: SparkSession,
    source: Source,
    *,
    model: ModelRef = SERVED_MODEL,
    k: int = defaults.CLUSTERS,
    seed: int = defaults.CLUSTER_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster users by their latent factors and return each user's cluster and demographics.

    Writes the centres to ``centers``. Writes each cluster's size (dimension ``all``) and its counts by
    gender, age and occupation to ``segments``.
    """
    users = read_collection(spark, source, "users").select(
        col("_id").alias("user_id"), *DEMOGRAPHICS
    )
    factors = read_model(spark, source, model)
    points = clustering.materialise_valid_points(
        users.join(factors.users, "user_id"), "features", factors.rank
    )
    centres = clustering.fit_centres(points, KMeansSettings(k, seed))
    clustered = clustering.assign_clusters(points, centres).drop("features")
    folder = resolve_output_folder(spark, output_dir, "cluster_users_by_taste")
    deliver(clustering.centres_to_table(spark, centres), f"{folder}/centers")
    deliver(
        count_values(
            explode_segments(clustered, overall=True), "cluster", *SEGMENT_COLUMNS
        ),
        f"{folder}/segments",
    )
    return clustered


def cluster_movies_by_content(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 8,
    seed: int = defaults.CLUSTER_SEED,
    keywords: int = 5,
    genre_slots: int = 2**10,
    term_slots: int = 2**12,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the enriched movies by genres, release year, votes and text, and summarise each cluster.

    Genres and terms are hashed into ``genre_slots`` and ``term_slots`` buckets respectively.
    Writes the cluster assignments to ``movie_clusters``.
    """
    movie_features = materialize(
        content.extract_content_features(read_collection(spark, source, "movies_full"))
    )
    clustered = materialize(
        content.cluster_content(
            movie_features, KMeansSettings(k, seed), genre_slots, term_slots
        )
    )
    folder = resolve_output_folder(spark, output_dir, "cluster_movies_by_content")
    deliver(clustered.select("movie_id", "cluster"), f"{folder}/movie_clusters")
    return content.describe_clusters(clustered, keywords)
