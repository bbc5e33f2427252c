"""Tests that streaming results match batch results regardless of event order, batching and simulated failures."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from matinee.jobs import JOBS
from matinee.sources.collections import read_collection
from matinee.sources.tables import StoredTable
from matinee.streaming.runner import TriggerConfig
from tests import brute_force
from tests.compare import assert_rows
from tests.samples import make_edge_case_rows, write_collections, write_rows


class StreamingSource:
    """Test input where one collection arrives in three files, out of order and with widely spaced duplicates."""

    def __init__(self, spark, folder, job_name, collection):
        rows_by_collection = make_edge_case_rows()
        self.spark = spark
        self.job = job_name
        self.collection = collection
        self.rows = rows_by_collection.pop(collection)
        self.source = write_collections(
            folder / "data", **rows_by_collection, **{collection: self.rows[0::3]}
        )
        self.out = folder / "out"

    def deliver(self, part_index):
        path = Path(
            self.source, f"{self.collection}.parquet", f"part{part_index}.parquet"
        )
        write_rows(path, self.collection, self.rows[part_index::3])

    def run(self):
        return JOBS[self.job](
            self.spark,
            self.source,
            output_dir=str(self.out),
            pace=TriggerConfig(files_per_batch=1),
        )

    def run_through_a_stop(self):
        """Run until the second micro-batch fails, then add the last file, restart and run to completion."""
        self.deliver(1)
        with pytest.raises(StreamingQueryException, match="stopped"):
            self.run()
        self.deliver(2)
        return self.run()

    def table(self, name):
        return read_collection(self.spark, str(self.out), name)


def assert_user_factors_use_latest_ratings(stream):
    movie_factors = brute_force.read_vectors(stream.source, "movie_factors", 10)
    sorted_events = sorted(
        stream.rows,
        key=lambda row: (row[4] or datetime.min.replace(tzinfo=timezone.utc), row[0]),
    )
    latest_ratings = {
        (u, m): r
        for _, u, m, r, _, _ in sorted_events
        if None not in (u, r) and m in movie_factors
    }
    user_factors = brute_force.solve_side(
        [(*pair, rating) for pair, rating in latest_ratings.items()], movie_factors
    )
    counts = Counter(user for user, _ in latest_ratings)
    expected = [
        (user, dim, x, counts[user])
        for user in user_factors
        for dim, x in enumerate(user_factors[user].tolist(), 1)
    ]
    assert_rows(stream.run_through_a_stop(), expected)


@pytest.fixture(scope="module")
def stop_in_second_batch():
    """Fail each job once, immediately after the first table write of its second micro-batch."""
    original_write = StoredTable.write
    failed_job_dirs = set()

    def write_then_fail(table, df, batch=None):
        original_write(table, df, batch)
        if batch == 1 and (job_dir := Path(table.path).parent) not in failed_job_dirs:
            failed_job_dirs.add(job_dir)
            raise OSError("stopped")

    with patch.object(StoredTable, "write", write_then_fail):
        yield


def test_streaming_job_leaves_no_active_queries_or_config_changes(spark, empty):
    session = spark.newSession()
    original_conf = session.conf.getAll
    JOBS["stream_latest_ratings"](session, empty)
    assert session.conf.getAll == original_conf
    assert not session.streams.active
