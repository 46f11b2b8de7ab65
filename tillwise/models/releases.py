"""Manage the model versions in a directory and track which are active.

Segment numbers are only meaningful alongside the price models fitted to them, so each training run writes a release:
a separate directory that becomes visible to readers once its manifest is written. Model tables at the top level of
the model directory, such as imported ones, may hold several versions that share one segment model.

The latest release is active until default versions are recorded. After that, only recording new defaults changes it.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.models.prices import FEATURES_TABLE, TREES_TABLE, PriceModels, read_trees
from tillwise.models.segments import SEGMENT_MODEL_TABLE, SegmentModel
from tillwise.sources.editions import get_latest_snapshot, write_snapshot
from tillwise.sources.filesystem import join_path, exists, is_complete, list_names
from tillwise.sources.small_tables import fetch, create_small_table
from tillwise.sources.tables import write_table

MANIFEST = "manifest.json"
DEFAULT_VERSIONS = "default_versions"

_DEFAULTS_SCHEMA = "cluster int, default_version int"


@dataclass(frozen=True)
class Release:
    version: int
    folder: str

    def publish(self, manifest: DataFrame) -> None:
        """Write the manifest, making this release visible to readers. Call only after all models are saved."""
        write_table(manifest, self.folder, MANIFEST, file_format="json")


@dataclass(frozen=True)
class StoredModels:
    """A consistent set of segment and price models, resolved when opened.

    ``folder`` holds the segment model. Price models are selected by ``version`` if set, then by the per-segment
    ``defaults``, falling back to each segment's latest version in ``folder``.
    """

    spark: SparkSession
    model_dir: str
    folder: str
    version: int | None
    defaults: Mapping[int, int]

    @classmethod
    def open(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Resolve the models for ``version``, defaulting to the active versions."""
        defaults = read_default_versions(spark, model_dir) if version is None else {}
        release_dir = _resolve_release_dir(
            spark, model_dir, max(defaults.values(), default=version)
        )
        return cls(spark, model_dir, release_dir, version, defaults)

    def load(self) -> tuple[SegmentModel, PriceModels]:
        return tuple(
            map_concurrently(
                self.spark, lambda load: load(), [self.segments, self.prices]
            )
        )

    def segments(self) -> SegmentModel:
        return SegmentModel.load(self.spark, self.folder)

    def has_prices(self) -> bool:
        return exists(self.spark, join_path(self.folder, TREES_TABLE))

    def prices(self) -> PriceModels:
        if not self.has_prices():
            raise ValueError(f"{self.folder} holds no price models")
        if not self.defaults:
            return PriceModels.load(self.spark, self.folder, self.version)
        versions = sorted(set(self.defaults.values()))
        models = map_concurrently(
            self.spark,
            lambda v: self.open(self.spark, self.model_dir, v).prices(),
            versions,
        )
        by_version = dict(zip(versions, models))
        return PriceModels(
            {
                segment: by_version[v].by_segment[segment]
                for segment, v in self.defaults.items()
            }
        )

    def versions(self) -> dict[int, int]:
        """Return the price model version for each segment that has one."""
        if self.defaults or not self.has_prices():
            return dict(self.defaults)
        latest_versions = (
            read_trees(self.spark, self.folder, self.version)
            .groupBy("cluster_no")
            .max("model_version")
        )
        return dict(row.values() for row in fetch(latest_versions))


def create_release(spark: SparkSession, model_dir: str) -> Release:
    """Allocate a new version and release path under ``model_dir``. Paths left by interrupted runs are never reused."""
    top_level_versions = (
        StoredModels(spark, model_dir, model_dir, None, {}).versions().values()
    )
    version = (
        max(
            [
                0,
                *top_level_versions,
                *(release.version for release in _list_releases(spark, model_dir)),
            ]
        )
        + 1
    )
    return Release(version, join_path(model_dir, f"release-{version:06d}"))


def read_default_versions(spark: SparkSession, model_dir: str) -> dict[int, int]:
    """Return each segment's default version, or an empty dict if none have been recorded."""
    snapshot_path = get_latest_snapshot(spark, join_path(model_dir, DEFAULT_VERSIONS))
    rows = (
        fetch(spark.read.schema(_DEFAULTS_SCHEMA).parquet(snapshot_path))
        if snapshot_path
        else []
    )
    return dict(row.values() for row in rows)


def record_default_versions(
    spark: SparkSession, model_dir: str, versions: Mapping[int, int]
) -> None:
    """Atomically set the default versions. They must all share the same segment model."""
    if versions != read_default_versions(spark, model_dir):
        defaults_df = create_small_table(
            spark, sorted(versions.items()), _DEFAULTS_SCHEMA
        ).coalesce(1)
        write_snapshot(defaults_df, join_path(model_dir, DEFAULT_VERSIONS))


def import_models(spark: SparkSession, source_dir: str, model_dir: str) -> None:
    """Copy saved model tables into ``model_dir``, where releases and default versions can then be added."""

    def copy_table(name: str) -> None:
        write_table(spark.read.parquet(join_path(source_dir, name)), model_dir, name)

    map_concurrently(
        spark, copy_table, [SEGMENT_MODEL_TABLE, FEATURES_TABLE, TREES_TABLE]
    )


def _resolve_release_dir(
    spark: SparkSession, model_dir: str, version: int | None
) -> str:
    """Return the published release directory for ``version`` (the latest if None), falling back to ``model_dir``."""
    for release in reversed(_list_releases(spark, model_dir)):
        if version in (None, release.version) and is_complete(
            spark, join_path(release.folder, MANIFEST)
        ):
            return release.folder
    return model_dir


def _list_releases(spark: SparkSession, model_dir: str) -> list[Release]:
    matches = (
        re.fullmatch(r"release-(\d+)", name) for name in list_names(spark, model_dir)
    )
    return [
        Release(int(match[1]), join_path(model_dir, match[0]))
        for match in matches
        if match
    ]
