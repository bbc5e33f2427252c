"""Size limits that control how work is distributed. Each can be overridden in the Spark session config."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum 8-byte vector elements broadcast by a search or a join to the most-rated movies; the rest is shuffled.
BROADCAST_ELEMENTS = Limit("spark.matinee.broadcastNumbers", 8_000_000)

# Target number of 8-byte elements per in-memory block; larger groups are split.
BLOCK_ELEMENTS = Limit("spark.matinee.blockNumbers", 2_000_000)

# Number of ratings per training task, processed in slices. A skewed id is aggregated from partial sums.
RATINGS_PER_BLOCK = Limit("spark.matinee.ratingsPerBlock", 8_000_000)

# Target number of rows per bucket of a stored table; a lookup reads whole buckets.
ROWS_PER_BUCKET = Limit("spark.matinee.rowsPerBucket", 100_000)
