"""Path utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(directory: str, name: str) -> str:
    """Return the path of ``name`` as a direct child of ``directory``."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a plain file or folder name")
    return f"{str(directory).rstrip('/')}/{name}"


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI as Spark would resolve it, for use by non-Spark readers."""
    filesystem, path = _open(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _open(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _open(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = _open(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under ``location``."""
    filesystem, path = _open(spark, location)
    return filesystem.getContentSummary(path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    temp_dir = join_path(parent, f"tillwise-temporary-{uuid.uuid4().hex}")
    filesystem, path = _open(spark, temp_dir)
    if filesystem.exists(path) or not filesystem.mkdirs(path):
        raise OSError(f"Could not make {temp_dir}")
    try:
        yield temp_dir
    finally:
        filesystem.delete(path, True)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(table_path, "_SUCCESS"))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the ``source`` directory to ``target``, which must not already exist."""
    filesystem, target_path = _open(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        _open(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")
