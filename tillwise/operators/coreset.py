"""Coreset construction: a small weighted sample of each group of points that preserves its outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr, seeded_uniform
from tillwise.sources.small_tables import broadcast_if_small

_POINTS_PER_RING = 32


def build_coreset(
    points: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Sample about ``size`` points per group, returning ``(*keys, id, *features, weight, group_size, group_mean)``.

    Points are stratified into rings around the group mean, each with twice the squared radius of the previous one
    (Chen, "On coresets for k-median and k-means clustering", 2009). Each ring has an additional sampling quota,
    so sparse outer rings are retained in full. Weighted sums over the sample are unbiased estimates of group sums.
    Sampling depends on ``id`` and the seed, not on how the points are partitioned.
    """
    group_stats = points.groupBy(*keys).agg(
        F.expr("count(*) AS group_size"),
        F.expr(f"{array_expr(f'avg({name})' for name in features)} AS group_mean"),
    )
    squared_distance = " + ".join(
        f"pow({name} - group_mean[{index}], 2)" for index, name in enumerate(features)
    )
    points_with_ring = points.join(
        broadcast_if_small(group_stats), list(keys)
    ).selectExpr("*", f"floor(log2(1e-6 + {squared_distance})) AS ring")
    ring_sizes = points_with_ring.groupBy(*keys, "ring").agg(
        F.expr("count(*) AS ring_size")
    )
    sample_probability = (
        f"least(1D, {size} / group_size + {_POINTS_PER_RING} / ring_size)"
    )
    return (
        points_with_ring.join(broadcast_if_small(ring_sizes), [*keys, "ring"])
        .where(f"{seeded_uniform('id', seed)} < {sample_probability}")
        .selectExpr(
            *keys,
            "id",
            *features,
            f"1 / {sample_probability} AS weight",
            "group_size",
            "group_mean",
        )
    )
