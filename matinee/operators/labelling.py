"""Nearest-centroid assignment and silhouette scores for data-derived, potentially high-cardinality labels.

Centroids stay in a DataFrame, grouped into blocks of bounded size. Distances are sums of squared differences, which
remain numerically stable for points far from the origin.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zip_with,
)

from matinee import defaults
from matinee.functions.vectors import (
    rounded_sort_key,
    is_valid_vector,
    squared_distance,
    squared_distances,
)
from matinee.limits import BLOCK_ELEMENTS
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import number_rows, top_per_group
from matinee.sources.scratch import materialize, materialize_with_metrics

# A centroid block is duplicated for every point compared with it, so it is kept well below BLOCK_ELEMENTS.
_CENTRE_BLOCKS_PER_BLOCK = 256
_MIN_CENTRES_PER_BLOCK = 2


def compute_centroids(points: DataFrame, n_dims: int) -> DataFrame:
    """Compute ``n_points``, mean ``features`` and ``scatter`` (total variance) for each non-null ``label``.

    Where a dimension is constant within a label, its exact value is used to avoid rounding error from averaging.
    """
    elements = [f"get(features, {index})" for index in range(n_dims)]
    means = ", ".join(f"if(min({x}) = max({x}), min({x}), avg({x}))" for x in elements)
    scatter = " + ".join(f"if(min({x}) = max({x}), 0, var_pop({x}))" for x in elements)
    groups = points.dropna(subset="label").groupBy("label")
    return groups.agg(
        count("*").alias("n_points"),
        expr(f"array({means})").alias("features"),
        expr(scatter).alias("scatter"),
    )


def _with_nearest_centroid(
    points: DataFrame,
    centroids: DataFrame,
    n_centroids: int,
    key: str,
    n_dims: int,
    decimals: int | None,
) -> DataFrame:
    """Add the ``nearest`` label and its ``distance``: the squared distance plus the centroid's ``scatter``.

    Centroids are numbered by ``centre_id``. Each point skips the centroid in its ``excluded`` column.
    """
    block_capacity = (
        BLOCK_ELEMENTS.of(points.sparkSession) // _CENTRE_BLOCKS_PER_BLOCK // n_dims
    )
    n_blocks = math.ceil(n_centroids / max(block_capacity, _MIN_CENTRES_PER_BLOCK))
    centroid_blocks = collect_list(
        struct("centre_id", "label", "features", "scatter")
    ).alias("centres")
    centroid_blocks = materialize(
        centroids.groupBy((col("centre_id") % n_blocks).alias("block")).agg(
            centroid_blocks
        )
    )
    replicated = points.withColumn(
        "block", explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))
    )
    joined = join_dimension(replicated, centroid_blocks, "block").withColumn(
        "positions", col("centres.features")
    )

    def build_candidate(centroid: Column, squared_dist: Column) -> Column:
        distance = squared_dist + centroid.scatter
        sort_keys = rounded_sort_key(distance, decimals), centroid.centre_id
        candidate = struct(
            *sort_keys, centroid.label.alias("nearest"), distance.alias("distance")
        )
        return when(~centroid.centre_id.eqNullSafe(col("excluded")), candidate)

    closest = array_min(
        zip_with(
            "centres",
            squared_distances("features", "positions", n_dims),
            build_candidate,
        )
    )
    assignments = joined.select(
        *points.drop("features").columns, closest.alias("closest")
    )
    if n_blocks > 1:
        assignments = top_per_group(assignments, [key], [asc_nulls_last("closest")], 1)
    return assignments.select("*", "closest.nearest", "closest.distance")


def assign_nearest_labels(
    points: DataFrame, centroids: DataFrame, key: str, n_dims: int
) -> DataFrame:
    """Replace each point's ``features`` with the ``nearest`` centroid's label and its ``squared_distance``.

    ``centroids`` is any table with ``label`` and ``features``. Ties go to the smaller label. Both output columns
    are null if there is no valid centroid.
    """
    passthrough_cols = points.drop("features").columns
    candidates = centroids.select(
        "label", col("features").cast("array<double>"), lit(0.0).alias("scatter")
    )
    numbered, n_centroids = number_rows(
        candidates.where(is_valid_vector("features", n_dims)),
        ["label", "features"],
        "centre_id",
    )
    if n_centroids:
        query_points = points.withColumn("excluded", lit(None).cast("bigint"))
        assignments = _with_nearest_centroid(
            query_points, numbered, n_centroids, key, n_dims, defaults.TIE_DECIMALS
        )
    else:
        null_label = lit(None).cast(centroids.schema["label"].dataType)
        assignments = points.withColumns(
            {"nearest": null_label, "distance": lit(None).cast("double")}
        )
    return assignments.select(
        *passthrough_cols, "nearest", col("distance").alias("squared_distance")
    )


def compute_silhouette_scores(points: DataFrame, key: str, n_dims: int) -> DataFrame:
    """Compute ``n_points`` and the mean ``silhouette`` per ``label``, along with the ``overall`` mean.

    Scores are null if there are fewer than two labels. A point's mean squared distance to a cluster equals its
    squared distance to the centroid plus the cluster's scatter, so the result is exact without pairwise comparisons.
    """
    centroids, n_centroids = number_rows(
        compute_centroids(points, n_dims), ["label"], "centre_id"
    )
    if n_centroids < 2:
        null_score = lit(None).cast("double")
        return centroids.select(
            "label",
            "n_points",
            null_score.alias("silhouette"),
            null_score.alias("overall"),
        )

    members = join_dimension(
        points, centroids.withColumnRenamed("features", "centre"), "label"
    )
    mean_dist = squared_distance("features", "centre", n_dims) + col("scatter")
    mean_dist_to_others = try_divide(mean_dist * col("n_points"), col("n_points") - 1)
    members = members.select(
        key,
        "label",
        "features",
        col("centre_id").alias("excluded"),
        mean_dist_to_others.alias("own"),
    )
    intra_dist = col("own")
    inter_dist = col("distance")
    score = when(
        intra_dist != inter_dist,
        (inter_dist - intra_dist) / greatest(intra_dist, inter_dist),
    ).otherwise(0.0)

    groups = _with_nearest_centroid(
        members, centroids, n_centroids, key, n_dims, None
    ).groupBy("label")
    label_scores = groups.agg(
        count("*").alias("n_points"), avg(score).alias("silhouette")
    )
    weighted_mean = F.sum(col("silhouette") * col("n_points")) / F.sum("n_points")
    label_scores, metrics = materialize_with_metrics(
        label_scores, overall=weighted_mean
    )
    return label_scores.withColumn("overall", lit(metrics["overall"]))
