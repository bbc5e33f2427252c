import logging
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from matinee import limits
from matinee.session import build_session
from tests import samples

# These limits force small test datasets through the code paths meant for large data.
LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_ELEMENTS.setting: 100,
    limits.BLOCK_ELEMENTS.setting: 400,
    limits.ROWS_PER_BUCKET.setting: 50,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # The suite runs many tiny queries, so the JVM's optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def given() -> str:
    """Return the path to the generated collections, at the smallest scale factor that can train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small edge-case collections with ties, nulls, duplicates and extreme IDs."""
    return samples.write_collections(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to empty collections."""
    return samples.write_collections(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for key, value in LOW_LIMITS.items():
        configure(key, value)


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a separate session with ``LOW_LIMITS`` always applied."""
    session = spark.newSession()
    for key, value in LOW_LIMITS.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[object, Future]]]:
    """Yield a function that submits a check to a thread pool for each ``case`` selected in the test module.

    Spark scheduling overhead dominates on data this small, so concurrency makes the suite several times faster.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        test.callspec.params["case"] for test in tests if "case" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda check: {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[str], dict]:
    """Return a function that looks up the most recently logged metrics for a subject."""
    caplog.set_level(logging.INFO, "matinee")
    return lambda subject: [
        r.figures for r in caplog.records if getattr(r, "subject", None) == subject
    ][-1]
