"""Fit, refit and summarise customer segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.models.segments import SegmentModel
from tillwise.operators.kmeans import KMeansSettings, fit_kmeans, run_lloyd_iteration
from tillwise.operators.preprocessing import fit_scaling
from tillwise.operators.statistics import code_counts, unpivot
from tillwise.schema import CATEGORIES, SEGMENT_ROLES
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import broadcast_if_small, create_small_table

SEGMENT_COUNT = 3
NO_SEGMENT = ALL_SEGMENTS = -1


def fit_segment_model(
    profiles: DataFrame,
    k: int = SEGMENT_COUNT,
    settings: KMeansSettings = KMeansSettings(),
    roles: Mapping[str, str] = SEGMENT_ROLES,
) -> SegmentModel:
    """Fit feature scaling and up to k segments, numbered by descending size. ``profiles`` is read many times."""
    scaling = fit_scaling(profiles, roles)
    points = checkpoint(
        scaling.apply(profiles).selectExpr("0 AS set_no", "id", *scaling.features)
    )
    clustering = fit_kmeans(points, scaling.features, [k], settings).get((0, k))
    if clustering is None:
        return SegmentModel(scaling, [[0.0] * len(roles)])
    centres_by_size = sorted(
        zip((-clustering.sizes).tolist(), clustering.centres.tolist())
    )
    return SegmentModel(scaling, [centre for size, centre in centres_by_size if size])


@dataclass(frozen=True)
class Refinement:
    """A refitted model, its segment sizes in the final iteration, and the iteration count."""

    model: SegmentModel
    sizes: list[int]
    passes: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (segment, feature, coordinate, self.sizes[segment], self.passes)
            for segment, centre in enumerate(self.model.centres)
            for feature, coordinate in zip(self.model.features, centre)
        ]
        return create_small_table(
            spark,
            rows,
            "cluster int, feature string, centre double, n_customers bigint, rounds int",
        )


def refine_centres(
    profiles: DataFrame,
    model: SegmentModel,
    tolerance: float = 1e-4,
    max_iterations: int = 300,
) -> Refinement:
    """Warm-start k-means from the model's centres. Segment IDs and the centres of empty segments are preserved.

    Converges when an iteration's sum of squared centre shifts is at most ``tolerance`` times the mean feature variance.
    """
    features = model.features
    centres = np.array(model.centres)
    points = checkpoint(
        model.scaling.apply(profiles).selectExpr("0 AS set_no", *features)
    )
    variances = list(
        points.selectExpr(*(f"var_pop({name})" for name in features)).first()
    )
    if None in variances:
        return Refinement(model, [0] * len(centres), passes=0)
    for iteration in range(1, max_iterations + 1):
        (clustering,) = run_lloyd_iteration(
            points, features, {(0, len(centres)): centres}
        ).values()
        centres = centres + clustering.moves
        if np.sum(clustering.moves**2) <= tolerance * np.mean(variances):
            break
    return Refinement(
        SegmentModel(model.scaling, centres.tolist()),
        clustering.sizes.tolist(),
        iteration,
    )


def segment_summary(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the non-null count and mean of each feature per segment, weighting customers equally."""
    return (
        unpivot(segmented, features, keep=["cluster"])
        .groupBy("cluster", F.expr("column_name AS feature"))
        .agg(F.expr("count(value) AS n"), F.expr("avg(value) AS mean"))
    )


def segment_modes(
    segmented: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the mode of each categorical column per segment, with one row per tied value."""
    frequency_rank = F.expr(
        "rank() OVER (PARTITION BY cluster, column_name ORDER BY n_customers DESC)"
    )
    return (
        code_counts(segmented, columns, by=["cluster"])
        .withColumn("place", frequency_rank)
        .where("place = 1")
        .drop("place")
    )


def segment_portraits(
    segmented: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each customer's categorical values with their segment's size and modes.

    Each ``typical_<column>`` array lists all tied modes in ascending order.
    """
    customers = checkpoint(segmented.select("id", "cluster", *columns))
    mode_exprs = map(
        "sort_array(collect_list(if(column_name = '{0}', code, NULL))) AS typical_{0}".format,
        columns,
    )
    sizes = customers.groupBy("cluster").agg(F.expr("count(*) AS n_customers"))
    segment_stats = sizes.join(
        segment_modes(customers, columns)
        .groupBy("cluster")
        .agg(*map(F.expr, mode_exprs)),
        "cluster",
    )
    return customers.join(broadcast_if_small(segment_stats), "cluster").select(
        *customers.columns, *segment_stats.columns[1:]
    )


def segment_migration(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count customers by previous and current segment, using ``NO_SEGMENT`` when there is no previous segment."""
    return (
        current_df.selectExpr("id", "cluster AS to_cluster")
        .join(hint_shuffle_join(previous_df.select("id", "cluster")), "id", "left")
        .groupBy(
            F.expr(f"coalesce(cluster, {NO_SEGMENT}) AS from_cluster"), "to_cluster"
        )
        .agg(F.expr("count(*) AS n_customers"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY from_cluster) AS share",
        )
    )
