"""Size thresholds read from the Spark session config. They select execution plans and never affect results."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigThreshold:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A customer with more visits than this is treated as a skewed key and split across tasks.
SKEW_THRESHOLD_VISITS = ConfigThreshold("spark.tillwise.heavyCardVisits", 100_000)

# Running totals over more rows than this are computed in range partitions.
MAX_SINGLE_SORT_ROWS = ConfigThreshold("spark.tillwise.singleSortRows", 2_000_000)

# A lookup table with more rows than this is shuffled instead of broadcast.
MAX_BROADCAST_ROWS = ConfigThreshold("spark.tillwise.broadcastRows", 250_000)

# Target number of rows per partition when shuffling visits.
ROWS_PER_TASK = ConfigThreshold("spark.tillwise.taskRows", 500_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to shuffle ``row_count`` rows, or 0 if Spark's default is sufficient.

    Spark creates at most ``shuffle_partitions`` partitions and coalesces them by compressed size, which is a poor
    estimate of the memory needed once the rows are joined and sorted.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK.of(spark))
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else 0
    )
