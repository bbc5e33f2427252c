"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from matinee.operators.joins import join_dimension
from matinee.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has the columns ``high`` and ``low``, with the larger node in ``high``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until only stars remain, which takes few iterations even for a long chain. The
    edge count never grows, and high-degree nodes are handled with a salted join.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        edges, large_star_changed = _relink_to_min_neighbour(edges, "low")
        edges, small_star_changed = _relink_to_min_neighbour(edges, "high")
        if not (large_star_changed or small_star_changed):
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _relink_to_min_neighbour(edges: DataFrame, endpoint: str) -> tuple[DataFrame, bool]:
    """Replace each edge's ``endpoint`` with its smallest neighbour. Return the edges and whether any changed."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    other_endpoint = col("high" if endpoint == "low" else "low")
    is_changed = coalesce(col("least") != other_endpoint, lit(False))
    relinked = join_dimension(edges, min_neighbours, endpoint, "left").select(
        when(is_changed, other_endpoint).otherwise(col("high")).alias("high"),
        coalesce("least", "low").alias("low"),
        is_changed.alias("moved"),
    )
    deduplicated = relinked.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    materialized, metrics = materialize_with_metrics(
        deduplicated, moved=count_if("moved")
    )
    return materialized.drop("moved"), metrics["moved"] > 0


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
