"""Read and write tables against declared schemas.

Writes never delete data. An existing table stays readable until its replacement is fully written, and is then moved
to a sibling ``_replaced`` directory, so a failed run loses nothing and a bad run can be rolled back.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schema import FEED_SCHEMA, REQUEST_SCHEMA, VISIT_SCHEMA
from tillwise.sources.filesystem import join_path, exists, list_names, move

BACKUP_DIR = "_replaced"

_SUCCESSOR = "_successor"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true"},
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnError(
            f"Required columns are missing from {table}: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema. Raise on missing columns instead of filling them with nulls."""
    require_columns(spark.read.parquet(path), schema.names, path)
    return spark.read.schema(schema).parquet(path).to(schema)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, VISIT_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FEED_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate logged requests. The key includes ``endpoint`` so that filters on it are pushed down."""
    return read_table(spark, path, REQUEST_SCHEMA).dropDuplicates(
        ["request_id", "endpoint"]
    )


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``folder``, replacing any existing table, and read it back."""
    path = join_path(folder, name)
    options = _FORMAT_OPTIONS[file_format]
    if swap_dir := _write_or_stage(df, folder, name, file_format, partition_by):
        _replace_table_dir(
            df.sparkSession, join_path(swap_dir, _SUCCESSOR), path, swap_dir
        )
    stored = df.sparkSession.read.load(path, file_format, df.schema, **options)
    return stored.selectExpr(*df.columns) if partition_by else stored


def write_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: str,
    *,
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``df``, leaving the others unchanged."""
    if swap_dir := _write_or_stage(df, folder, name, file_format, partition_by):
        staging_dir = join_path(swap_dir, _SUCCESSOR)
        table_dir = join_path(folder, name)
        for partition in list_names(df.sparkSession, staging_dir):
            if partition.startswith(f"{partition_by}="):
                _replace_table_dir(
                    df.sparkSession,
                    join_path(staging_dir, partition),
                    join_path(table_dir, partition),
                    swap_dir,
                )


def _write_or_stage(
    df: DataFrame, folder: str, name: str, file_format: str, partition_by: str | None
) -> str | None:
    """Write a new table directly. If it already exists, stage ``df`` in a new swap directory and return its path."""
    path, swap_dir = join_path(folder, name), None
    if exists(df.sparkSession, path):
        swap_dir = join_path(join_path(folder, BACKUP_DIR), uuid.uuid4().hex)
        path = join_path(swap_dir, _SUCCESSOR)
    df.write.save(
        path, file_format, partitionBy=partition_by, **_FORMAT_OPTIONS[file_format]
    )
    return swap_dir


def _replace_table_dir(
    spark: SparkSession, source: str, target: str, backup_dir: str
) -> None:
    if exists(spark, target):
        move(spark, target, join_path(backup_dir, target.rpartition("/")[2]))
    move(spark, source, target)
