"""Base class and state helpers shared by all streaming jobs.

These jobs accept arbitrarily late data, so a watermark could never expire state. State is therefore kept in
Parquet tables instead of the state store. Each batch reads the state written by earlier batches and writes
under its own batch ID, so replaying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from tillwise.functions.time import utc_date
from tillwise.schema import LONG, make_schema
from tillwise.sources.filesystem import join_path, exists, is_file
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import checkpoint, short_lived_scratch
from tillwise.sources.small_tables import fetch, create_small_table
from tillwise.sources.tables import write_table

MAX_FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A streaming job over a directory of Parquet files. Its tables and checkpoint are stored in ``output_dir``."""

    input_schema: StructType

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, such as '1 minute', it stops once caught up."""
        if is_file(self.spark, input_path):
            # The file source requires a directory or a glob, so pass a single file as a glob.
            parent_dir, _, file_name = input_path.rpartition("/")
            input_path = f"{parent_dir or '.'}/{{{file_name}}}"
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFilesPerTrigger", max_files
        )
        return (
            reader.parquet(input_path)
            .writeStream.foreachBatch(self._process_and_tidy_up)
            .option("checkpointLocation", join_path(self.output_dir, "progress"))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(
        self, input_path: str, max_files: int = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Process every file that has arrived since the last run, and return the result."""
        self.start(input_path, max_files=max_files).awaitTermination()
        return self.result()

    def log(self, name: str) -> "BatchLog":
        return BatchLog(self.spark, join_path(self.output_dir, name))

    def keyed_table(
        self, name: str, schema: StructType, *keys: str, **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, join_path(self.output_dir, name), schema, keys, **options
        )

    def _process_and_tidy_up(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.process(batch, batch_id)


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        return write_table(df, self.path, f"batch_no={batch_id}")

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_small_table(self.spark, [], schema)
        df = self.spark.read.schema(
            StructType([*schema, *make_schema(batch_no=LONG)])
        ).parquet(self.path)
        return (df if before is None else df.where(f"batch_no < {before}")).drop(
            "batch_no"
        )


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores the keys of processed messages, so that duplicates are dropped no matter how late they arrive.

    Duplicates share the original's ``received_at``, so a batch is checked only against the days it contains.
    """

    log: BatchLog
    key: str

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch and drop messages recorded by earlier batches."""
        deduplicated = batch.dropDuplicates([self.key])
        if batch_id == 0:
            return deduplicated
        deduplicated = checkpoint(deduplicated)
        days = [
            row["received_day"]
            for row in fetch(
                self._entries(deduplicated).select("received_day").distinct()
            )
        ]
        seen_keys = self.log.read(
            make_schema(**{self.key: LONG, "received_day": DateType()}), before=batch_id
        )
        return deduplicated.join(
            seen_keys.where(F.col("received_day").isin(days)), self.key, "left_anti"
        )

    def record(self, messages: DataFrame, batch_id: int) -> None:
        self.log.append(
            self._entries(messages).sortWithinPartitions("received_day"), batch_id
        )

    def _entries(self, messages: DataFrame) -> DataFrame:
        return messages.selectExpr(
            self.key, f"{utc_date('received_at')} AS received_day"
        )


def add_to_totals(
    table: KeyedTable, deltas: DataFrame, batch_id: int, count: str
) -> None:
    """Add signed deltas to the table's non-key columns by key. Delete keys whose ``count`` column reaches 0."""
    keys = list(table.keys)
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in keys
    ]
    totals = checkpoint(deltas.groupBy(*keys).agg(*sum_exprs))
    if batch_id > 0:
        in_key_range = F.col(keys[0]).between(
            *fetch(totals.agg(F.min(keys[0]), F.max(keys[0])))[0].values()
        )
        previous_totals = table.read(batch_id, lambda df: df.where(in_key_range)).join(
            totals, keys, "left_semi"
        )
        totals = totals.unionByName(previous_totals).groupBy(*keys).agg(*sum_exprs)
    table.upsert(
        totals.where(f"{count} > 0"), batch_id, remove=totals.where(f"{count} = 0")
    )
