"""Lloyd's k-means, with any number of fits sharing each scan of the data.

MLlib's estimator scans the data separately for every fit, cannot warm-start from saved centres, and its
initialisation depends on the partitioning. Choosing the number of segments takes dozens of fits and retraining must
be reproducible, so the iteration is implemented here: tasks compute partial aggregates and Spark merges them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr
from tillwise.functions.vectors import (
    distance_error_bound,
    nearest_centre,
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
)
from tillwise.operators.coreset import build_coreset
from tillwise.sources.small_tables import fetch

# Identifies a fit: (set_no, k), optionally followed by further keys such as the restart number.
FitKey = tuple[int, ...]


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    A fit converges when the relative decrease in inertia from updating its centres would be below ``tolerance``.
    Each of the ``restarts`` initialises its centres from a weighted sample of about ``coreset_size`` points.
    """

    seed: int = 42
    restarts: int = 10
    tolerance: float = 1e-5
    max_passes: int = 300
    coreset_size: int = 2000


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and their statistics from one pass over all points."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float
    # Offset from each centre to the mean of its points; 0 for an empty cluster.
    moves: np.ndarray
    # Per centre: the squared distance to its farthest point, followed by that point's coordinates.
    farthest: np.ndarray

    @property
    def gain(self) -> float:
        """The decrease in inertia from moving each centre to the mean of its points."""
        return float(self.sizes @ squared_norms(self.moves))


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[FitKey, Clustering]:
    """Cluster each ``set_no`` of ``(set_no, id, *features)`` once for every k. ``points`` is scanned many times.

    One pass ranks all initialisations by inertia on the full data, and the best is then iterated to convergence.
    A cluster stays empty only if there are fewer than k distinct points.
    """
    candidates = run_lloyd_iteration(
        points, features, _init_centres(points, features, k_values, settings)
    )
    # Round the inertia so floating-point noise cannot reorder ties. Each fit's best candidate sorts last.
    ranked_keys = sorted(
        candidates, key=lambda key: (-float(f"{candidates[key].inertia:.9e}"), key)
    )
    results = active = {key[:2]: candidates[key] for key in ranked_keys}
    for _ in range(settings.max_passes - 1):
        updates = {
            fit: _update_centres(clustering, settings.tolerance)
            for fit, clustering in active.items()
        }
        active = run_lloyd_iteration(
            points,
            features,
            {fit: centres for fit, centres in updates.items() if centres is not None},
        )
        if not active:
            break
        results = results | active
    return results


def run_lloyd_iteration(
    points: DataFrame,
    features: Sequence[str],
    centres_by_fit: Mapping[FitKey, np.ndarray],
) -> dict[FitKey, Clustering]:
    """Assign every point to its nearest centre in each fit, in one scan. Only partial aggregates are shuffled."""
    if not centres_by_fit:
        return {}
    n_features = len(features)
    fit_keys = list(centres_by_fit)
    partial_stats = points.selectExpr("set_no", *features).mapInArrow(
        lambda batches: _aggregate_cluster_stats(batches, centres_by_fit),
        "fit_no int, centre_no int, totals array<double>, farthest array<double>",
    )
    merged_stats = partial_stats.groupBy("fit_no", "centre_no").agg(
        F.expr(
            f"{array_expr(f'sum(totals[{i}])' for i in range(2 + n_features))} AS totals"
        ),
        F.expr("max(farthest) AS farthest"),
    )
    totals = {
        fit: np.zeros((len(centres), 2 + n_features))
        for fit, centres in centres_by_fit.items()
    }
    farthest = {
        fit: np.zeros((len(centres), 1 + n_features))
        for fit, centres in centres_by_fit.items()
    }
    for row in fetch(merged_stats):
        totals[fit_keys[row["fit_no"]]][row["centre_no"]] = row["totals"]
        farthest[fit_keys[row["fit_no"]]][row["centre_no"]] = row["farthest"]
    return {
        fit: Clustering(
            centres=centres_by_fit[fit],
            sizes=sums[:, 0].astype(np.int64),
            inertia=float(sums[:, 1].sum()),
            moves=sums[:, 2:] / np.maximum(sums[:, :1], 1),
            farthest=farthest[fit],
        )
        for fit, sums in totals.items()
    }


def nearest_centres(
    features: Sequence[str], centre_sets: Sequence[np.ndarray]
) -> Column:
    """Return an array column with the index of each row's nearest centre in each of ``centre_sets``."""

    @F.arrow_udf("array<int>")
    def nearest(*columns: pa.Array) -> pa.Array:
        points = to_matrix(columns)
        labels = [nearest_centre(points, centres) for centres in centre_sets]
        return to_list_array(np.column_stack(labels).astype(np.int32))

    return nearest(*features)


def _aggregate_cluster_stats(batches, centres_by_fit: Mapping[FitKey, np.ndarray]):
    """Aggregate a partition by fit and centre: count, summed squared distances and offsets, and farthest point."""
    totals = {
        fit: np.zeros((len(centres), 2 + centres.shape[1]))
        for fit, centres in centres_by_fit.items()
    }
    farthest = {
        fit: np.zeros((len(centres), 1 + centres.shape[1]))
        for fit, centres in centres_by_fit.items()
    }
    for batch in batches:
        matrix = to_matrix(batch.columns)
        points_by_set = {
            set_no: matrix[matrix[:, 0] == set_no, 1:]
            for set_no in {fit[0] for fit in centres_by_fit}
        }
        for fit, centres in centres_by_fit.items():
            points = points_by_set[fit[0]]
            if not len(points):
                continue
            labels = nearest_centre(points, centres)
            membership = (labels == np.arange(len(centres))[:, None]).astype(np.float64)
            offsets = points - centres[labels]
            distances = membership * squared_norms(offsets)
            totals[fit] += np.column_stack(
                [membership.sum(axis=1), distances.sum(axis=1), membership @ offsets]
            )
            candidates = np.column_stack(
                [distances.max(axis=1), points[distances.argmax(axis=1)]]
            )
            farthest[fit] = np.where(
                candidates[:, :1] > farthest[fit][:, :1], candidates, farthest[fit]
            )
    keys = np.array(
        [
            (fit_no, centre_no)
            for fit_no, centres in enumerate(centres_by_fit.values())
            for centre_no in range(len(centres))
        ],
        np.int32,
    )
    yield pa.record_batch(
        [
            *keys.T,
            to_list_array(np.vstack(list(totals.values()))),
            to_list_array(np.vstack(list(farthest.values()))),
        ],
        names=["fit_no", "centre_no", "totals", "farthest"],
    )


def _update_centres(clustering: Clustering, tolerance: float) -> np.ndarray | None:
    """Return the updated centres, or None if converged. Empty clusters are relocated to the farthest points."""
    centres = clustering.centres + clustering.moves
    farthest = clustering.farthest[np.argsort(-clustering.farthest[:, 0])]
    farthest = farthest[farthest[:, 0] > 10 * distance_error_bound(farthest[:, 1:]), 1:]
    empty_clusters = np.flatnonzero(clustering.sizes == 0)[: len(farthest)]
    centres[empty_clusters] = farthest[: len(empty_clusters)]
    return (
        centres
        if len(empty_clusters) or clustering.gain > tolerance * clustering.inertia
        else None
    )


def _init_centres(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> dict[FitKey, np.ndarray]:
    seed, restarts = settings.seed, settings.restarts

    def init_group_centres(group: pa.Table) -> pa.Table:
        set_no = group["set_no"][0].as_py()
        k = group["k"][0].as_py()
        matrix = to_matrix(group.sort_by("id").select(["weight", *features]).columns)
        rng = np.random.default_rng([seed, set_no, k])
        centre_sets = [
            _fit_weighted_kmeans(matrix[:, 1:], matrix[:, 0], k, rng).tolist()
            for _ in range(restarts)
        ]
        return (
            group.select(["set_no", "k"])
            .slice(0, 1)
            .append_column("starts", [[centre_sets]])
        )

    initial_centres = (
        build_coreset(points, features, ["set_no"], settings.coreset_size, seed)
        .selectExpr(
            "set_no", "id", "weight", *features, f"explode({array_expr(k_values)}) AS k"
        )
        .groupBy("set_no", "k")
        .applyInArrow(
            init_group_centres, "set_no int, k int, starts array<array<array<double>>>"
        )
    )
    return {
        (row["set_no"], row["k"], restart): np.array(centres)
        for row in fetch(initial_centres)
        for restart, centres in enumerate(row["starts"])
    }


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centres to a weighted coreset, initialised with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = np.tile(rng.choice(points, p=weights / weights.sum()), (k, 1))
    min_sq_distances = squared_norms(points - centres[0])
    for centre_no in range(1, k):
        sampling_weights = weights * min_sq_distances
        if sampling_weights.sum() > 0:
            candidates = rng.choice(
                points, size=4, p=sampling_weights / sampling_weights.sum()
            )
            candidate_sq_distances = np.minimum(
                squared_distances(candidates, points), min_sq_distances
            )
            best = (candidate_sq_distances @ weights).argmin()
            centres[centre_no], min_sq_distances = (
                candidates[best],
                candidate_sq_distances[best],
            )

    previous_inertia = np.inf
    inertia = min_sq_distances @ weights
    while inertia < (1 - 1e-4) * previous_inertia:
        member_weights = (
            nearest_centre(points, centres) == np.arange(k)[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            member_weights @ points,
            cluster_weights,
            out=centres,
            where=cluster_weights > 0,
        )
        previous_inertia = inertia
        inertia = squared_distances(centres, points).min(axis=0) @ weights
    return centres
