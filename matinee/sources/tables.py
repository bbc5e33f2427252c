"""Merge-on-read Parquet tables with atomic upserts and appends.

An upsert writes only its own rows, as a new layer; a read takes each key from the latest layer that contains it.
Write cost therefore scales with the size of the change rather than the size of the table.

For tables with a lookup expression, large layers are hash-bucketed on that expression so that lookups scan only
the relevant buckets.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, floor, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from matinee.limits import ROWS_PER_BUCKET
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import latest_per_key
from matinee.session import create_empty_df
from matinee.sources.commits import CommitLog, CommitRecord, new_data_folder
from matinee.sources.scratch import materialize_with_metrics, write_with_metrics

MAX_LAYERS = 8

# Lookup values hash to this many slots; each bucket of a layer covers a contiguous range of slots.
_NUM_HASH_SLOTS = 2**16


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the upsert ambiguous."""


class StoredTable:
    """A table under ``path``. Writes are upserts if ``key`` is set, and appends otherwise.

    ``found_by`` is the SQL lookup expression used by `read_matching`. Its value must never change for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        found_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.key = list(key)
        self.found_by = found_by
        self._log = CommitLog(spark, path)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "StoredTable | None":
        """Open the table at ``path`` with its committed schema and key, or return None if it does not exist."""
        commit = CommitLog(spark, path).latest()
        return (
            cls(spark, path, StructType.fromJson(commit["schema"]), commit["key"])
            if commit
            else None
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        commit = self._log.latest()
        return self._resolve(commit["layers"] if commit else [])

    def read_matching(self, values: DataFrame) -> DataFrame:
        """Return rows whose ``found_by`` value is in ``values``, a single-column DataFrame of the same type."""
        lookup_values = values.toDF("_value").distinct()
        commit = self._log.latest()
        layers = commit["layers"] if commit else []
        slots = None
        if any("buckets" in layer for layer in layers):
            slots = [
                slot
                for (slot,) in lookup_values.select(_hash_slot(col("_value")))
                .distinct()
                .collect()
            ]
        df = self._resolve(layers, slots).withColumn("_value", expr(self.found_by))
        return join_dimension(df, lookup_values, "_value", "left_semi").drop("_value")

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet. Keys must be unique."""
        if self._log.latest() is None:
            self._publish([self._write_layer(rows)], None, None)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Keys must be unique."""
        commit = self._log.latest()
        self._publish([self._write_layer(rows)], None, commit)

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert or append ``rows``. Streams pass the micro-batch id as ``batch`` to make replays idempotent."""
        commit = self._log.latest()
        layers, last_batch = (
            (commit["layers"], commit["batch"]) if commit else ([], None)
        )
        if batch is not None and last_batch is not None and batch <= last_batch:
            return
        layer = self._write_layer(rows)
        if layer["rows"]:
            self._refuse_duplicates(layer)
            layers = self._compacted([*layers, layer])
        self._publish(layers, last_batch if batch is None else batch, commit)

    def _publish(
        self, layers: list[CommitRecord], batch: int | None, after: CommitRecord | None
    ) -> None:
        commit = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "layers": layers,
            "batch": batch,
        }
        self._log.publish(commit, after["version"] if after else 0)

    def _write_layer(self, rows: DataFrame) -> CommitRecord:
        folder = new_data_folder()
        rows = rows.to(self.schema)
        if self.found_by:
            rows, metrics = materialize_with_metrics(rows, count=count("*"))
            buckets = min(
                _NUM_HASH_SLOTS,
                math.ceil(metrics["count"] / ROWS_PER_BUCKET.of(self.spark)),
            )
            if buckets > 1:
                return {
                    "folder": folder,
                    "rows": metrics["count"],
                    **self._write_buckets(rows, folder, buckets),
                }
        return {
            "folder": folder,
            "rows": write_with_metrics(rows, f"{self.path}/{folder}", count=count("*"))[
                "count"
            ],
        }

    def _write_buckets(
        self, rows: DataFrame, folder: str, buckets: int
    ) -> CommitRecord:
        bucketed_df = rows.withColumn(
            "_bucket",
            floor(_hash_slot(expr(self.found_by)) * buckets / _NUM_HASH_SLOTS),
        )
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            f"{self.path}/{folder}"
        )
        nonempty_buckets = {
            bucket for (bucket,) in bucketed_df.select("_bucket").distinct().collect()
        }
        return {
            "found_by": self.found_by,
            "buckets": buckets,
            "empty": sorted(set(range(buckets)) - nonempty_buckets),
        }

    def _folders(self, layer: CommitRecord, slots: Sequence[int] | None) -> list[str]:
        """Return the layer's folders that may contain values in ``slots``. None disables bucket pruning."""
        root = f"{self.path}/{layer['folder']}"
        if slots is None or layer.get("found_by") != self.found_by:
            return [root]
        buckets = {
            slot * layer["buckets"] // _NUM_HASH_SLOTS for slot in slots
        }.difference(layer["empty"])
        return [f"{root}/_bucket={bucket}" for bucket in sorted(buckets)]

    def _scan(
        self, *layers: CommitRecord, slots: Sequence[int] | None = None
    ) -> DataFrame:
        folders = [folder for layer in layers for folder in self._folders(layer, slots)]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _refuse_duplicates(self, layer: CommitRecord) -> None:
        if not self.key:
            return
        key_counts = (
            self._scan(layer).groupBy(self.key).agg(count("*").alias("_copies"))
        )
        duplicate_key = key_counts.where(col("_copies") > 1).select(self.key).first()
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"the batch for {self.path} holds {duplicate_key.asDict()} more than once"
            )

    def _resolve(
        self, layers: list[CommitRecord], slots: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key. The base layer, usually by far the largest, is only filtered, not ranked."""
        if not self.key or len(layers) < 2:
            return self._scan(*layers, slots=slots)
        base_df, *deltas = (self._scan(layer, slots=slots) for layer in layers)
        changes_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", lit(index)) for index, df in enumerate(deltas)),
        )
        changed_keys = changes_df.select(struct(*self.key).alias("_key"))
        unchanged_df = base_df.join(
            changed_keys, struct(*self.key) == col("_key"), "left_anti"
        )
        latest_df = (
            latest_per_key(changes_df, self.key, ["_layer"])
            if len(deltas) > 1
            else changes_df
        )
        return unchanged_df.union(latest_df.drop("_layer"))

    def _compacted(self, layers: list[CommitRecord]) -> list[CommitRecord]:
        """Above `MAX_LAYERS`, compact the newest layers, stopping at one much larger than all newer ones combined."""
        if len(layers) <= MAX_LAYERS:
            return layers
        start = len(layers) - 2
        while start > 0 and layers[start - 1]["rows"] <= 2 * sum(
            layer["rows"] for layer in layers[start:]
        ):
            start -= 1
        return [*layers[:start], self._write_layer(self._resolve(layers[start:]))]


def _hash_slot(value: Column) -> Column:
    return pmod(xxhash64(value), _NUM_HASH_SLOTS)


def deliver(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored result."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def upsert(
    rows: DataFrame, path: str, key: Sequence[str], batch: int | None = None
) -> None:
    """Upsert ``rows`` into the keyed table at ``path``, creating it if it does not exist."""
    StoredTable(rows.sparkSession, path, rows.schema, key).write(rows, batch)


def get_or_create_working_copy(
    rows: DataFrame, path: str, key: Sequence[str], found_by: str | None = None
) -> StoredTable:
    """Return the keyed table at ``path``, seeding it with ``rows`` if it does not exist yet."""
    table = StoredTable(rows.sparkSession, path, rows.schema, key, found_by)
    table.seed(rows)
    return table
