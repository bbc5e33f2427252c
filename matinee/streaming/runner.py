"""Helpers for running streaming queries and processing their micro-batches with batch code."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from matinee.operators.ratings import normalize_event_columns
from matinee.sources.collections import Source, resolve_source
from matinee.sources.scratch import new_scratch_path, scratch_scope

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = Lock()


class TriggerConfig(NamedTuple):
    """Streaming trigger settings. Without an ``interval`` (e.g. "1 minute"), the query processes available data and stops."""

    files_per_batch: int | None = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_collection_stream(
    spark: SparkSession, source: Source, collection: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a collection as a file stream using its declared schema."""
    return resolve_source(source).stream(
        spark, collection, trigger_config.files_per_batch
    )


def read_event_stream(
    spark: SparkSession, source: Source, trigger_config: TriggerConfig
) -> DataFrame:
    """Read rating events as a stream, including duplicates."""
    return normalize_event_columns(
        read_collection_stream(spark, source, "rating_events", trigger_config)
    )


def deduplicate_stream(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late the duplicates arrive.

    Spark shuffles all rows with the same key to one task. To avoid skew from a heavily duplicated row, the first
    pass salts the key with the input partition ID, which spreads the duplicates across tasks.
    """
    partially_deduplicated_df = df.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partially_deduplicated_df.drop("_origin").dropDuplicates([key])


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A streaming query copies them when it starts."""
    with _stream_start_lock, ExitStack() as cleanup:
        for name, value in _STATE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup.callback(spark.conf.unset, name)
        yield


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    trigger_config: TriggerConfig,
) -> None:
    """Start ``writers``, keyed by checkpoint path, and await their termination. If one query fails, stop them all."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with ExitStack() as cleanup:
        active_queries = []
        with _use_state_store_defaults(spark):
            for checkpoint_path, writer in writers.items():
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )
                cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``process_batch`` must pass the ID to the tables it writes.
    Each batch is staged as Parquet and read back in the caller's session. Rereading it therefore does not touch
    the state store, and joins use adaptive query execution, which is disabled in stateful streams.
    """
    spark = stream_df.sparkSession

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark)
            batch_df.write.parquet(staging_path)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )

    run_streams(
        spark,
        {
            checkpoint_path: stream_df.writeStream.outputMode("update").foreachBatch(
                stage_and_process_batch
            )
        },
        trigger_config,
    )
