"""Upserts on plain Parquet."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillwise.sources.filesystem import (
    join_path,
    is_complete,
    list_names,
    get_size_bytes,
)
from tillwise.sources.small_tables import broadcast_if_small, fetch, create_small_table
from tillwise.sources.tables import write_table

# Filters a table to a subset of its keys, keeping all rows for each selected key.
KeyFilter = Callable[[DataFrame], DataFrame]

_RANGES_PER_LOOKUP = 32


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of LSM-style runs, each a Parquet directory under ``path`` named by its version range.

    A run holds the full set of new rows for each of its keys, so an upsert writes only the changed keys. Runs are
    immutable and become visible once their write job completes: an interrupted write leaves the table unchanged, and
    a replayed batch can read the table as it was ``before`` its own version. Concurrent writers are not supported.

    Files are sorted by the first key column, so a filter on it skips most of them. The newest runs are compacted when
    there are at least ``merge_after`` of them and the oldest is no larger than the rest combined, so a row is rewritten
    only as often as the table doubles. ``initial`` supplies the base rows, so an existing table need not be copied.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    initial: DataFrame | None = None
    merge_after: int = 16

    def next_version(self) -> int:
        """Return the next version to write, or 0 for a new table."""
        return max((last_version for _, last_version in self._runs()), default=-1) + 1

    def read(
        self, before: int | None = None, only: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the table, applying the optional key filter ``only`` to each run before merging."""
        dfs = [self._read(run) for run in self._runs(before)]
        if self.initial is not None:
            dfs.insert(0, self._as_changes(self.initial))
        if not dfs:
            return create_small_table(self.spark, [], self.schema)
        return (
            self._latest(list(map(only, dfs)))
            .where("NOT is_removal")
            .selectExpr(*self.schema.names)
        )

    def upsert(
        self, df: DataFrame, version: int, *, remove: DataFrame | None = None
    ) -> None:
        """Replace the stored rows for every key in ``df`` or ``remove`` with the rows in ``df``.

        Idempotent: writing an existing version leaves the table's contents unchanged.
        """
        changes = self._as_changes(df)
        if remove is not None:
            tombstones = remove.selectExpr(*self.keys, "true AS is_removal")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write_once((version, version), changes)

        runs = self._runs()
        sizes = (
            [get_size_bytes(self.spark, self._folder(run)) for run in runs]
            if len(runs) >= self.merge_after
            else []
        )
        for start in range(len(sizes) - self.merge_after + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted = self._latest([self._read(run) for run in runs[start:]])
                self._write_once(
                    (runs[start][0], runs[-1][1]),
                    compacted.repartitionByRange(*self.keys),
                )
                break

    def _as_changes(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names, "false AS is_removal")

    def _latest(self, dfs: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the last DataFrame containing it. The first is largest and skips the window."""
        base, *deltas = dfs
        if not deltas:
            return base
        changes = latest = reduce(
            DataFrame.union,
            (df.withColumn("run", F.lit(i)) for i, df in enumerate(deltas)),
        )
        if len(deltas) > 1:
            last_run = F.max("run").over(Window.partitionBy(*self.keys))
            latest = changes.withColumn("last_run", last_run).where("run = last_run")
        unchanged = base.join(
            changes.select(*self.keys).distinct(), list(self.keys), "left_anti"
        )
        return unchanged.unionByName(latest.drop("run", "last_run"))

    def _runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """Return the minimal set of complete runs covering all versions below ``before``, oldest first."""
        matches = filter(
            None,
            (
                re.fullmatch(r"(\d+)-(\d+)", name)
                for name in list_names(self.spark, self.path)
            ),
        )
        active_runs = []
        for run in sorted(
            ((int(match[1]), int(match[2])) for match in matches),
            key=lambda run: (-run[1], run[0]),
        ):
            if (before is None or run[1] < before) and is_complete(
                self.spark, self._folder(run)
            ):
                active_runs.append(run)
                before = run[0]
        return active_runs[::-1]

    def _folder(self, run: tuple[int, int]) -> str:
        return join_path(self.path, _run_dir_name(run))

    def _read(self, run: tuple[int, int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("is_removal", BooleanType())])
        return self.spark.read.schema(schema).parquet(self._folder(run))

    def _write_once(self, run: tuple[int, int], changes: DataFrame) -> None:
        if not is_complete(self.spark, self._folder(run)):
            write_table(
                changes.sortWithinPartitions(self.keys[0]),
                self.path,
                _run_dir_name(run),
            )


def build_key_filter(keys_df: DataFrame, key: str) -> KeyFilter:
    """Build a filter for the integer ``key`` values in ``keys_df``, with range predicates pushed down to the scan."""
    values = broadcast_if_small(keys_df.select(key).distinct())
    min_key, max_key = values.agg(F.min(key), F.max(key)).first()
    width = ((max_key or 0) - (min_key or 0)) // _RANGES_PER_LOOKUP + 1
    ranges = fetch(
        values.groupBy(F.expr(f"{key} div {width}")).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
    )
    range_predicate = (
        " OR ".join(
            f"({key} >= {row['low']} AND {key} <= {row['high']})" for row in ranges
        )
        or "false"
    )
    return lambda df: df.where(range_predicate).join(values, key, "left_semi")


def _run_dir_name(run: tuple[int, int]) -> str:
    return f"{run[0]:010d}-{run[1]:010d}"
