"""Compute per-customer silhouette scores in time linear in the number of customers.

The score is ``(b - a) / max(a, b)``, where ``a`` is the mean distance to the rest of the customer's segment and
``b`` is the minimum mean distance to another segment. Customers in singleton segments score 0.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr, double_literal, squared_distances_to
from tillwise.functions.vectors import squared_distances, to_list_array, to_matrix
from tillwise.operators.coreset import build_coreset
from tillwise.operators.segments import ALL_SEGMENTS
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import fetch, collect_as_arrow

# Error tolerance of a mean Euclidean silhouette score, compared with the exact pairwise result.
SILHOUETTE_ERROR = 0.02

_STANDARD_ERRORS, _RELATIVE_SPREAD = 3, 0.25
_DISTANCES_PER_CHUNK = 1_000_000


def squared_silhouette(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each customer's exact squared Euclidean silhouette score and nearest other segment.

    The mean squared distance to a segment equals the squared distance to its centre plus its variance.
    """
    points = checkpoint(segmented.select("id", "cluster", *features))
    segment_stats = fetch(
        points.groupBy("cluster").agg(
            F.expr("count(*) AS n"),
            F.expr(f"{array_expr(f'avg({name})' for name in features)} AS mean"),
            F.expr(
                f"{' + '.join(f'var_pop({name})' for name in features)} AS variance"
            ),
        )
    )
    if len(segment_stats) < 2:
        return points.selectExpr(
            "id", "cluster", "int(NULL) AS next_cluster", "double(NULL) AS silhouette"
        )
    centre_distances_expr = squared_distances_to(
        (segment["mean"] for segment in segment_stats), features
    )
    mean_distances_expr = array_expr(
        f"struct(to_means[{index}] + {double_literal(segment['variance'])} AS distance,"
        f" {segment['cluster']} AS segment, {segment['n']}L AS n)"
        for index, segment in enumerate(segment_stats)
    )
    return (
        points.selectExpr("id", "cluster", f"{centre_distances_expr} AS to_means")
        .selectExpr("id", "cluster", f"{mean_distances_expr} AS distances")
        .selectExpr(
            "id",
            "cluster",
            "filter(distances, to -> to.segment = cluster)[0] AS own",
            "array_min(filter(distances, to -> to.segment != cluster)) AS other",
        )
        .selectExpr(
            "*",
            "try_divide(own.distance * own.n, own.n - 1) AS a",
            "other.distance AS b",
        )
        .selectExpr(
            "id",
            "cluster",
            "other.segment AS next_cluster",
            "coalesce(try_divide(b - a, greatest(a, b)), 0D) AS silhouette",
        )
    )


def segment_silhouette(
    segmented: DataFrame,
    features: Sequence[str],
    tolerance: float = SILHOUETTE_ERROR,
    seed: int = 42,
) -> DataFrame:
    """Estimate the mean Euclidean silhouette per segment and overall (``ALL_SEGMENTS``), within ``tolerance``."""
    points = checkpoint(
        segmented.selectExpr("id", "array(cluster) AS segments", *features)
    )
    scores = euclidean_silhouettes(points, features, tolerance, seed)
    segment_totals = checkpoint(
        scores.groupBy("cluster").agg(
            F.expr("count(*) AS n"), F.expr("sum(score) AS total")
        )
    )
    overall = segment_totals.selectExpr(
        str(ALL_SEGMENTS), "coalesce(sum(n), 0)", "sum(total) / sum(n)"
    )
    return segment_totals.selectExpr(
        "cluster", "n AS n_customers", "total / n AS silhouette"
    ).union(overall)


def coreset_size(tolerance: float) -> int:
    """Return the per-segment coreset size needed to estimate a mean score within ``tolerance``.

    A score's error is bounded by the relative error of its mean distances. After calibrating to the segment's size
    and mean, the residual spread of a distance is about a quarter of its mean. The size allows three standard errors.
    """
    return ceil((_STANDARD_ERRORS * _RELATIVE_SPREAD / tolerance) ** 2)


def euclidean_silhouettes(
    points: DataFrame, features: Sequence[str], tolerance: float, seed: int
) -> DataFrame:
    """Return ``(id, grouping_no, cluster, score)`` for each point and each element of its ``segments`` array.

    Every point is scored. Its mean distance to a segment is estimated from that segment's coreset, whose
    weights are calibrated to the segment's exact size and mean. The score is null when fewer than two segments
    are non-empty.
    """
    members = points.selectExpr(
        "id", *features, "posexplode(segments) AS (grouping_no, cluster)"
    )
    coreset = collect_as_arrow(
        build_coreset(
            members, features, ["grouping_no", "cluster"], coreset_size(tolerance), seed
        )
    )
    scorer = _SilhouetteScorer(coreset, features)

    @F.arrow_udf("array<double>")
    def silhouette_udf(segments: pa.Array, *columns: pa.Array) -> pa.Array:
        assignments = segments.flatten().to_numpy().reshape(len(segments), -1)
        return to_list_array(scorer.score(to_matrix(columns), assignments))

    scored = points.select(
        "id", "segments", silhouette_udf("segments", *features).alias("scores")
    )
    return scored.selectExpr(
        "id", "segments", "posexplode_outer(scores) AS (grouping_no, score)"
    ).selectExpr("id", "grouping_no", "segments[grouping_no] AS cluster", "score")


class _SilhouetteScorer:
    """Score points against all segment coresets. Shared coreset points are deduplicated before computing distances."""

    def __init__(self, coreset: pa.Table, features: Sequence[str]):
        vectors = to_matrix(coreset.select(features).columns)
        _, first_point_rows, point_indices = np.unique(
            coreset["id"].to_numpy(), return_index=True, return_inverse=True
        )
        keys = to_matrix(coreset.select(["grouping_no", "cluster"]).columns)
        self.segments, first_segment_rows, segment_indices = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        self.sizes = coreset["group_size"].to_numpy()[first_segment_rows]
        self.points = vectors[first_point_rows]
        self.weights = np.zeros((len(first_point_rows), len(first_segment_rows)))
        weights = coreset["weight"].to_numpy()
        for index, mean in enumerate(
            coreset["group_mean"].take(first_segment_rows).to_pylist()
        ):
            mask = segment_indices == index
            self.weights[point_indices[mask], index] = _calibrate_weights(
                weights[mask], vectors[mask] - mean, self.sizes[index]
            )

    def score(self, points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            points, 1 + len(points) * len(self.points) // _DISTANCES_PER_CHUNK
        )
        distance_sums = np.vstack(
            [
                np.sqrt(squared_distances(chunk, self.points)) @ self.weights
                for chunk in chunks
            ]
        )
        scores = np.full(assignments.shape, np.nan)
        for grouping_no, labels in enumerate(assignments.T):
            grouping_mask = self.segments[:, 0] == grouping_no
            if grouping_mask.sum() < 2:
                continue
            is_member = labels[:, None] == self.segments[grouping_mask, 1]
            num_other_members = is_member @ self.sizes[grouping_mask] - 1
            a = distance_sums[:, grouping_mask][is_member] / np.maximum(
                num_other_members, 1
            )
            b = np.where(
                is_member,
                np.inf,
                distance_sums[:, grouping_mask] / self.sizes[grouping_mask],
            ).min(axis=1)
            scale = np.maximum(a, b)
            scores[:, grouping_no] = np.divide(
                b - a,
                scale,
                out=np.zeros_like(a),
                where=(num_other_members > 0) & (scale > 0),
            )
        return scores


def _calibrate_weights(
    weights: np.ndarray, centred_points: np.ndarray, size: int
) -> np.ndarray:
    """Return the closest weights that sum to ``size`` and reproduce the true mean (Deville and Särndal, 1992)."""
    design_matrix = np.column_stack([np.ones(len(centred_points)), centred_points])
    residual = (
        np.append(size, np.zeros(centred_points.shape[1])) - weights @ design_matrix
    )
    # A point with weight 1 represents only itself, so its weight is not adjusted.
    weighted_design = (weights - 1)[:, None] * design_matrix
    return (
        weights
        + weighted_design
        @ np.linalg.lstsq(design_matrix.T @ weighted_design, residual, rcond=1e-9)[0]
    )
