"""Factor model persistence and a registry that tracks the currently served model."""

from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from matinee import defaults
from matinee.operators.factors import (
    FactorModel,
    count_vectors_by_validity,
    filter_valid_vectors,
)
from matinee.reporting import log_metrics
from matinee.sources.collections import Source, read_collection
from matinee.sources.commits import CommitLog, CommitRecord, new_data_folder
from matinee.sources.scratch import write_with_metrics

_FACTOR_TABLES = ("user_factors", "movie_factors")


class NamedModel(NamedTuple):
    """A reference to a model in the ``user_factors`` and ``movie_factors`` collections."""

    name: str = defaults.MODEL_NAME
    rank: int = defaults.MODEL_RANK


# A model in the collections, a `ModelStore` path, or a `ModelRegistry` path (which resolves to its served model).
ModelRef = NamedModel | str

SERVED_MODEL = NamedModel()


class CorruptModelError(RuntimeError):
    """Raised when a committed model's files are unreadable or no longer match what was saved."""


class SavedModel(NamedTuple):
    """A loaded model and the metadata saved with it, such as its hyperparameters."""

    model: FactorModel
    facts: CommitRecord


def _build_checksum_aggregates(df: DataFrame) -> dict[str, Column]:
    return {"count": count("*"), "checksum": bit_xor(xxhash64(*df.columns))}


class ModelStore:
    """Stores a single model under ``path``. Each save atomically replaces the previous model."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._log = CommitLog(spark, path)

    def save(self, model: FactorModel, metadata: CommitRecord) -> None:
        """Write both factor tables with their original ids, then commit them together with ``metadata``."""
        commit = {"folder": new_data_folder(), "rank": model.rank, "facts": metadata}
        for side, df in (("users", model.users), ("movies", model.movies)):
            metrics = write_with_metrics(
                df,
                f"{self.path}/{commit['folder']}/{side}",
                **_build_checksum_aggregates(df),
            )
            commit[side] = {"schema": df.schema.jsonValue(), "content": metrics}
        self._log.publish(commit, self._log.version())

    def load(self) -> SavedModel | None:
        """Load the model and verify its checksums. Return None if no model has been committed."""
        try:
            commit = self._log.latest()
            if commit is None:
                return None
            users = self._verified(commit, "users")
            movies = self._verified(commit, "movies")
            return SavedModel(
                FactorModel(users, movies, commit["rank"]), commit["facts"]
            )
        except (PySparkException, Py4JJavaError, ValueError, KeyError) as error:
            raise CorruptModelError(
                f"the model in {self.path} cannot be read; refit it"
            ) from error

    def _verified(self, commit: CommitRecord, side: str) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit[side]["schema"]))
        df = reader.parquet(f"{self.path}/{commit['folder']}/{side}")
        metrics = df.agg(
            *(expr.alias(name) for name, expr in _build_checksum_aggregates(df).items())
        ).first()
        if metrics.asDict() != commit[side]["content"]:
            raise CorruptModelError(
                f"the {side} of the model in {self.path} differ from those saved; refit it"
            )
        return df


class ModelRegistry:
    """Stores multiple models under ``path`` and tracks the served model in a commit log.

    A model can only be promoted after it has been saved, so the served model is always complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, f"{path}/in_service")

    def add(self, model: FactorModel, metadata: CommitRecord) -> str:
        """Save a model to the registry without promoting it, and return its name."""
        name = f"model-{uuid4().hex}"
        self.store(name).save(model, metadata)
        return name

    def store(self, name: str) -> ModelStore:
        return ModelStore(self._spark, f"{self._path}/{name}")

    def promote(self, name: str) -> None:
        """Promote a saved model to serving. To roll back, promote an earlier model."""
        if not CommitLog(self._spark, self.store(name).path).version():
            raise FileNotFoundError(
                f"no model named {name} has been saved in {self._path}"
            )
        self._log.publish({"model": name}, self._log.version())

    def in_service(self) -> SavedModel | None:
        commit = self._log.latest()
        return self.store(commit["model"]).load() if commit else None


def read_model(spark: SparkSession, source: Source, model: ModelRef) -> FactorModel:
    """Read a model's ids and vectors, excluding vectors with the wrong dimension or non-finite values."""
    if isinstance(model, NamedModel):
        users, movies = (
            filter_valid_vectors(read_collection(spark, source, name), *model)
            for name in _FACTOR_TABLES
        )
        return FactorModel(users, movies, model.rank)
    saved = ModelRegistry(spark, model).in_service() or ModelStore(spark, model).load()
    if saved is None:
        raise FileNotFoundError(f"no model has been saved in {model}")
    users = saved.model.users
    movies = saved.model.movies
    return FactorModel(
        users.select("user_id", "features"),
        movies.select("movie_id", "features"),
        saved.model.rank,
    )


def log_invalid_vectors(spark: SparkSession, source: Source, model: ModelRef) -> None:
    """Log how many vectors `read_model` keeps and drops. Skip model folders, which contain only valid vectors."""
    if isinstance(model, NamedModel):
        tables = (read_collection(spark, source, name) for name in _FACTOR_TABLES)
        log_metrics(
            f"vectors of {model.name}", **count_vectors_by_validity(*tables, *model)
        )
