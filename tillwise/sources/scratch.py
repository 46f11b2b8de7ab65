"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import join_path, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short-lived scratch folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return join_path(
        _scoped_scratch_dir.get() or get_checkpoint_dir(spark),
        f"tillwise-{label}-{uuid.uuid4().hex}",
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data checkpointed or staged within the block. It must not be read afterwards."""
    with temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Use for aggregates that are read in full several times."""
    if _scoped_scratch_dir.get():
        return stage_as_parquet(df)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large tables that benefit from column or partition pruning."""
    staging_dir = new_scratch_dir(df.sparkSession, "stage")
    df.write.parquet(staging_dir, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block, preserving its partitioning. Lost partitions are recomputed."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()
