"""Persist artifacts across runs: fitted models, search indexes and completed pipeline stages.

Each attempt writes to its own directory, and a completion marker points to the one that succeeded. Partial output
from an interrupted run is therefore never read as a result, and nothing is overwritten or deleted.
"""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from matinee.reporting import log_metrics
from matinee.session import create_small_df
from matinee.sources.files import exists, write_text_atomically, read_text
from matinee.sources.scratch import materialize

_COMPLETION_MARKER = "finished.json"


def load_or_build_table(
    spark: SparkSession,
    base_dir: str | None,
    name: str,
    build: Callable[[], DataFrame],
    *,
    recipe: str,
) -> DataFrame:
    """Load table ``name`` from ``base_dir``, building and saving it first if no earlier run completed it.

    ``recipe`` describes how the table is built; a mismatch with the stored recipe raises ValueError. If ``base_dir``
    is None, the table is always built and has the same lifetime as other intermediate tables.
    """
    if base_dir is None:
        return materialize(build())
    table_dir = f"{base_dir}/{name}"
    marker_path = f"{table_dir}/{_COMPLETION_MARKER}"
    reused = exists(spark, marker_path)
    if not reused:
        attempt_id = uuid4().hex
        build().write.parquet(f"{table_dir}/{attempt_id}")
        write_text_atomically(
            spark, marker_path, json.dumps({"attempt": attempt_id, "recipe": recipe})
        )
    metadata = json.loads(read_text(spark, marker_path))
    if metadata["recipe"] != recipe:
        raise ValueError(
            f"{table_dir} was made by another recipe: {metadata['recipe']!r}, not {recipe!r}"
        )
    path = f"{table_dir}/{metadata['attempt']}"
    log_metrics(name, path=path, reused=reused)
    return spark.read.parquet(path)


def load_or_fit_arrays(
    spark: SparkSession,
    base_dir: str | None,
    name: str,
    fit: Callable[[], Sequence[ArrayLike]],
    *,
    recipe: str,
) -> Sequence[ArrayLike]:
    """Load or fit a model's parameter arrays; see `load_or_build_table`. Stored values are read back as doubles."""
    if base_dir is None:
        return fit()

    def build_table() -> DataFrame:
        rows = [
            (index, np.shape(array), np.ravel(array).astype(float))
            for index, array in enumerate(fit())
        ]
        return create_small_df(
            spark, rows, "place int, shape array<int>, numbers array<double>"
        )

    table = (
        load_or_build_table(spark, base_dir, name, build_table, recipe=recipe)
        .toArrow()
        .sort_by("place")
    )
    return [
        np.array(flat.values).reshape(shape.as_py())
        for shape, flat in zip(table["shape"], table["numbers"])
    ]
