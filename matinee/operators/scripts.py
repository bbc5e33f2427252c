"""Run user-supplied SQL against named DataFrames."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matinee.session import bind_to_session, clone_session


def run_script(
    spark: SparkSession, statements: Sequence[str], tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Run SQL statements in order and unmodified, with ``tables`` registered as temporary views.

    Returns each statement's result. Statements run in a cloned session, so later ones see the temporary views
    and settings of earlier ones, while the caller's session is unaffected even if a statement fails.
    """
    session = clone_session(spark)
    for name, df in tables.items():
        bind_to_session(session, df).createOrReplaceTempView(_quote_identifier(name))
    with _preserve_global_views(session, " ".join(statements).lower()):
        return [session.sql(statement) for statement in statements]


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single SQL statement with `run_script` and return its result."""
    return run_script(spark, [query], tables)[0]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def _preserve_global_views(session: SparkSession, script: str) -> Iterator[None]:
    """On exit, restore the global temporary views that the script references, since all sessions share them."""
    database = session.conf.get("spark.sql.globalTempDatabase")

    def list_referenced_views() -> list[str]:
        views = (
            session.sql(f"SHOW VIEWS IN {database}").collect()
            if "global" in script
            else []
        )
        return [
            view.viewName
            for view in views
            if view.namespace == database and view.viewName.lower() in script
        ]

    snapshot = {
        name: session.table(f"{database}.{_quote_identifier(name)}")
        for name in list_referenced_views()
    }
    try:
        yield
    finally:
        for name in list_referenced_views():
            if name in snapshot and session.table(
                f"{database}.{_quote_identifier(name)}"
            ).sameSemantics(snapshot[name]):
                del snapshot[name]
            else:
                session.catalog.dropGlobalTempView(name)
        for name, df in snapshot.items():
            df.createGlobalTempView(_quote_identifier(name))
