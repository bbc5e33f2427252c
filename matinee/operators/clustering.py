"""K-means over a ``features`` array. Only the k centres are held on the driver."""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    when,
)

from matinee import defaults
from matinee.functions.vectors import (
    array_literal,
    is_valid_vector,
    mean_vector,
    squared_distances,
)
from matinee.limits import BROADCAST_ELEMENTS
from matinee.operators.factors import coordinates
from matinee.reporting import log_metrics
from matinee.session import create_small_df
from matinee.sources.scratch import materialize_with_metrics

Centres = list[list[float]]


class KMeansSettings(NamedTuple):
    k: int = defaults.CLUSTERS
    seed: int = defaults.CLUSTER_SEED
    iterations: int = defaults.CLUSTER_ITERATIONS
    tolerance: float = defaults.CLUSTER_TOLERANCE

    def estimator(self) -> KMeans:
        return KMeans(
            k=self.k,
            seed=self.seed,
            maxIter=self.iterations,
            tol=self.tolerance,
            predictionCol="cluster",
        )


def materialise_valid_points(
    df: DataFrame, features: str | Sequence[str], size: int | None = None
) -> DataFrame:
    """Materialise the rows whose vector has ``size`` finite values, as ``features``, and log how many are dropped.

    ``features`` names an array column, or several numeric columns that together form the vector.
    """
    vector, size = (
        (col(features), size)
        if isinstance(features, str)
        else (array(*features), len(features))
    )
    typed = df.withColumn("features", vector.cast("array<double>"))
    validated = typed.withColumn(
        "features", when(is_valid_vector("features", size), col("features"))
    )
    points, counts = materialize_with_metrics(
        validated, kept=F.count("features"), left_out=count_if(isnull("features"))
    )
    log_metrics("feature vectors", **counts)
    return points.where(isnotnull("features"))


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add each point's nearest ``cluster`` and its ``squared_distance``. Ties go to the lowest cluster id."""
    distances = squared_distances(
        "features", "centres", len(centres[0]) if centres else 1
    )
    scored = points.withColumn(
        "centres", array_literal(centres, "array<array<double>>")
    ).withColumn("to_all", distances)
    min_distance = array_min("to_all")
    cluster = (array_position("to_all", min_distance) - 1).cast("int")
    return scored.select(
        *points.columns,
        cluster.alias("cluster"),
        min_distance.alias("squared_distance"),
    )


class RefinementResult(NamedTuple):
    """The final centres, the cluster sizes in the last iteration, and the number of iterations run."""

    centres: Centres
    sizes: list[int]
    passes: int


def refine_centres(
    points: DataFrame, centres: Centres, max_iterations: int, tolerance: float
) -> RefinementResult:
    """Run Lloyd's algorithm (1982) until no centre moves more than ``tolerance``, up to ``max_iterations``.

    An empty cluster keeps its centre. The algorithm is deterministic.
    """
    state = RefinementResult(centres, [0] * len(centres), 0)
    while centres and state.passes < max_iterations:
        groups = assign_clusters(points, state.centres).groupBy("cluster")
        means = groups.agg(
            mean_vector("features", len(centres[0])), F.count("*")
        ).collect()
        new_centres = list(state.centres)
        sizes = [0] * len(centres)
        for cluster, mean, count in means:
            new_centres[cluster], sizes[cluster] = mean, count
        max_shift = max(map(math.dist, new_centres, state.centres))
        state = RefinementResult(new_centres, sizes, state.passes + 1)
        if max_shift <= tolerance:
            break
    return state


def fit_centres(points: DataFrame, settings: KMeansSettings) -> Centres:
    """Fit Spark's k-means and return k centres, or fewer only if there are fewer than k distinct points."""
    if points.isEmpty():
        return []
    model = settings.estimator().fit(
        points.select(array_to_vector(col("features")).alias("features"))
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    # Random initialisation can miss a distinct point when the data is mostly duplicates.
    if len(centres) < settings.k:
        for _ in range(
            points.select("features").distinct().limit(settings.k).count()
            - len(centres)
        ):
            farthest = (
                assign_clusters(points, centres)
                .orderBy(desc("squared_distance"), "features")
                .first()
            )
            centres.append(farthest.features)
            centres = refine_centres(
                points, centres, settings.iterations, settings.tolerance
            ).centres
    return centres


def centres_to_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert the centres to rows of ``cluster``, ``dim`` and ``center``."""
    return coordinates(
        create_small_df(spark, enumerate(centres), "cluster int, centre array<double>"),
        "centre",
        "center",
    )


def centres_from_table(table: DataFrame, size: int) -> dict[int, list[float]]:
    """Collect `centres_to_table` output by cluster id. Like any k-means model, it must fit in a task's memory."""
    max_elements = BROADCAST_ELEMENTS.of(table.sparkSession)
    rows = table.select("cluster", "dim", "center").take(max_elements + 1)
    if len(rows) > max_elements:
        raise ValueError(
            f"the centres hold more than {BROADCAST_ELEMENTS.setting} = {max_elements} numbers"
        )
    centres = {
        cluster: [row.center for row in group]
        for cluster, group in groupby(sorted(rows), itemgetter(0))
    }
    if any(len(centre) != size for centre in centres.values()):
        raise ValueError(f"every centre needs {size} coordinates")
    return centres


class ClusteringMetrics(NamedTuple):
    """The size and sum of squared distances of each cluster, and the overall mean silhouette score."""

    sizes: list[int]
    costs: list[float]
    silhouette: float | None


def evaluate_clustering(points: DataFrame, centres: Centres) -> ClusteringMetrics:
    """Compute metrics for the nearest-centre assignment.

    The silhouette score uses squared distance and needs at least two non-empty clusters.
    """
    assigned = assign_clusters(points, centres)
    sizes = [0] * len(centres)
    costs = [0.0] * len(centres)
    cluster_stats = (
        assigned.dropna(subset="cluster")
        .groupBy("cluster")
        .agg(F.count("*"), F.sum("squared_distance"))
    )
    for cluster, count, cost in cluster_stats.collect():
        sizes[cluster], costs[cluster] = count, cost
    if sum(map(bool, sizes)) < 2:
        return ClusteringMetrics(sizes, costs, None)
    predictions = assigned.select(
        "cluster", array_to_vector(col("features")).alias("features")
    )
    return ClusteringMetrics(
        sizes, costs, ClusteringEvaluator(predictionCol="cluster").evaluate(predictions)
    )
