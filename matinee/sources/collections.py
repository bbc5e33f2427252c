"""Read and write named collections as files or through a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.session import create_small_df
from matinee.sources.schemas import SCHEMAS
from matinee.sources.tables import StoredTable

# These formats fail when a numeric column is read as a string; other formats cast it implicitly.
_TYPED_FORMATS = ("parquet", "orc", "avro")


@dataclass(frozen=True)
class CollectionSource:
    """Location, format and options for accessing collections.

    The collection ``name`` is the file or folder ``<location>/<name>.<format>``. A stored table at
    ``<location>/<name>`` takes precedence, so jobs can be chained by setting ``output_dir`` to ``location``.
    For a connector that takes no path, omit ``location`` and use a ``{name}`` placeholder in an option value.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, schema: str | None) -> DataFrame:
        """Read a collection with ``schema``, or with its stored types if ``schema`` is None."""
        reader = spark.read.format(self.format).options(**self._options_for(name))
        if self.location is None:
            return reader.load(schema=schema)
        table = StoredTable.find(spark, f"{self.location}/{name}")
        return (
            table.read()
            if table
            else reader.load(f"{self.location}/{name}.{self.format}", schema=schema)
        )

    def stream(
        self, spark: SparkSession, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a collection as a stream, using its declared schema."""
        reader = (
            spark.readStream.format(self.format)
            .schema(SCHEMAS[name])
            .options(**self._options_for(name))
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can match either a single file or a folder.
        return reader.load(
            self.location and f"{self.location}/{{{name}.{self.format}}}"
        )

    def write(self, df: DataFrame, name: str) -> None:
        """Write a collection to new files, or append it through the connector, which may upsert by id."""
        writer = df.write.format(self.format).options(**self._options_for(name))
        if self.location is None:
            writer.save(mode="append")
        else:
            writer.save(f"{self.location}/{name}.{self.format}")

    def _options_for(self, name: str) -> dict[str, str]:
        return {
            option: value.replace("{name}", name)
            for option, value in self.options.items()
        }


Source = CollectionSource | str


def resolve_source(source: Source) -> CollectionSource:
    """Return ``source`` as a `CollectionSource`, treating a plain path as a folder of Parquet collections."""
    return (
        source
        if isinstance(source, CollectionSource)
        else CollectionSource(str(source))
    )


def read_collection(
    spark: SparkSession, source: Source, name: str, *, like: str | None = None
) -> DataFrame:
    """Read a collection with the declared schema of ``like`` or ``name``; infer the schema if none is declared."""
    return resolve_source(source).read(spark, name, SCHEMAS.get(like or name))


def read_if_present(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Like `read_collection`, but return an empty DataFrame if the collection does not exist yet."""
    try:
        return read_collection(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_small_df(spark, [], SCHEMAS[name])


def read_as_stored(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a collection with its stored types, ignoring any declared schema."""
    return resolve_source(source).read(spark, name, None)


def read_links(spark: SparkSession, source: Source) -> DataFrame:
    """Read the link table with its declared schema, even if its external ids are stored as integers."""
    if resolve_source(source).format in _TYPED_FORMATS:
        return read_as_stored(spark, source, "movies_id").to(
            StructType.fromDDL(SCHEMAS["movies_id"])
        )
    return read_collection(spark, source, "movies_id")
