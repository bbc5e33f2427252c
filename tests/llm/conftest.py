from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from matinee.session import create_small_df
from tests.llm.corpora import LABELS_SCHEMA, make_documents, make_edge_case_documents


def _write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a corpus of edge-case documents with null, duplicate, conflicting and orphaned labels."""
    labels = [
        (5, 1, 0),
        (5, 1, 1),
        (10, 1, 0),
        (11, 0, None),
        (0, 0, 0),
        (None, 1, 0),
        (3, None, 0),
        (99, 0, 0),
    ]
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return _write_tables(
        corpus_dir,
        documents=make_edge_case_documents(spark),
        labels=create_small_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a corpus with empty tables."""
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    return _write_tables(
        corpus_dir,
        documents=make_documents(spark, []),
        labels=create_small_df(spark, [], LABELS_SCHEMA),
    )


@pytest.fixture(params=["given", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(corpus: str) -> list[tuple[int | None, str]]:
    """Return the (doc_id, text) pairs in `corpus`, replacing null text with an empty string."""
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ]


@pytest.fixture
def store(tmp_path: Path):
    """Return a function that writes named tables to a temporary directory."""
    return lambda **tables: _write_tables(tmp_path, **tables)
