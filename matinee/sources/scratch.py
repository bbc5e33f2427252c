"""Intermediate tables in the cluster's shared folder, which ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, is pruned by
column when read again, and has a true size, on which the choice of a broadcast can rest.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matinee.reporting import log_metrics
from matinee.session import bind_to_session, clone_session
from matinee.sources.files import ManagedFolder

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="matinee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Log and return the job's output folder: ``output_dir`` if given, otherwise a new path in the shared folder."""
    folder = output_dir or f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    log_metrics(job_name, output_dir=folder)
    return folder


@lru_cache(maxsize=8)
def _get_app_scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "scratch")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created inside the block when it ends, instead of at application exit."""
    folder = ManagedFolder(spark, shared_folder(spark), "scratch")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_app_scratch_folder(spark, shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return f"{_get_scratch_folder(spark)}/{uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet folder and compute the aggregates over them in the same pass."""
    if not aggregates:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    ).write.parquet(path)
    return observation.get


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` as an intermediate table and return it with the aggregate metrics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    metrics = write_with_metrics(rows, path, **aggregates)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as an intermediate table and return that table."""
    return materialize_with_metrics(rows)[0]


class StepMaterializer:
    """Materializes each step of a long computation, in which individual rows may be large.

    A step's shuffle files are deleted as soon as it is written. If cleanup were left to the garbage collector,
    shuffle files from every step would accumulate on executor disks. The caller's session settings are unchanged.
    """

    def __init__(self, spark: SparkSession):
        self._session = clone_session(spark)
        for key, value in _STEP_SETTINGS.items():
            self._session.conf.set(key, value)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but write using the step-specific session settings."""
        return self._write(rows, new_scratch_path(rows.sparkSession))

    def rolling_store(self, max_retained: int) -> Callable[[DataFrame], DataFrame]:
        """Return a variant of `store` that retains only its last ``max_retained`` tables to bound disk usage."""
        folders: list[ManagedFolder] = []

        def materialize_step(rows: DataFrame) -> DataFrame:
            folder = ManagedFolder(
                rows.sparkSession, _get_scratch_folder(rows.sparkSession), "step"
            )
            materialized_df = self._write(rows, f"{folder.path}/rows")
            folders.append(folder)
            if len(folders) > max_retained:
                folders.pop(0).remove()
            return materialized_df

        return materialize_step

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        bind_to_session(self._session, rows).write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
