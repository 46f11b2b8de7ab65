"""Versioned snapshots, stored as numbered directories so that readers never see partial output.

A snapshot becomes visible once its write job completes. Nothing is renamed, so an interrupted write cannot leave
readers without a table, and there is no copy-on-rename cost on object stores.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import join_path, is_complete, list_names
from tillwise.sources.tables import write_table


def write_snapshot(
    df: DataFrame, base_dir: str, file_format: str = "parquet"
) -> tuple[str, DataFrame]:
    """Write ``df`` as the next snapshot in ``base_dir``. Return its path and the DataFrame read back from it."""
    name = f"{max(map(int, _list_snapshots(df.sparkSession, base_dir)), default=0) + 1:06d}"
    return join_path(base_dir, name), write_table(
        df, base_dir, name, file_format=file_format
    )


def get_latest_snapshot(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the latest complete snapshot, or None if there is none."""
    paths = (
        join_path(base_dir, name) for name in reversed(_list_snapshots(spark, base_dir))
    )
    return next((path for path in paths if is_complete(spark, path)), None)


def _list_snapshots(spark: SparkSession, base_dir: str) -> list[str]:
    return sorted(filter(str.isdecimal, list_names(spark, base_dir)), key=int)
