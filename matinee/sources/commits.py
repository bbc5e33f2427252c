"""Commit log for atomic writes.

A writer writes its data to a new folder, then publishes a small versioned commit record that points to it. Readers
follow the latest commit, so partial writes are never visible and nothing is ever overwritten.
"""

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from matinee.sources import files

CommitRecord = dict[str, Any]


class CommitLog:
    """A log of versioned commit records under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._records = f"{path}/_commits"

    def version(self) -> int:
        """Return the latest committed version, or 0 if the log is empty.

        Versions are contiguous, so an exponential search finds the latest without listing every commit file.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._path_of(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def latest(self) -> CommitRecord | None:
        """Return the latest commit record, including its ``version``, or None if the log is empty."""
        version = self.version()
        return (
            json.loads(files.read_text(self._spark, self._path_of(version)))
            if version
            else None
        )

    def publish(self, commit: CommitRecord, after: int) -> None:
        """Commit version ``after + 1``. Raise FileExistsError if another writer has already committed it."""
        text = json.dumps({**commit, "version": after + 1}, indent=1)
        files.write_text_atomically(self._spark, self._path_of(after + 1), text)

    def _path_of(self, version: int) -> str:
        return f"{self._records}/{version:012d}.json"


def new_data_folder() -> str:
    """Return a unique folder name for a write attempt, relative to the log's path."""
    return f"data-{uuid4().hex}"
