"""Tests for k-means and silhouette scores on synthetic datasets larger than the coreset."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import collect_sorted_tuples
from tillwise.models.scaling import FeatureScale, Scaling
from tillwise.models.segments import SegmentModel
from tillwise.operators.kmeans import KMeansSettings, fit_kmeans
from tillwise.operators.segment_count import gap_statistic
from tillwise.operators.segments import fit_segment_model, refine_centres
from tillwise.operators.silhouette import (
    coreset_size,
    segment_silhouette,
    squared_silhouette,
)
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import create_small_table
from tillwise.sources.tables import MissingColumnError

FEATURES = ["x", "y", "z"]
UNSCALED = Scaling(
    tuple(FeatureScale(name, "impute", 0.0, 0.0, 1.0) for name in FEATURES)
)
BLOBS = {(0, 0, 0): 3000, (9, 9, 0): 2000, (0, 9, 9): 1000}


def table(spark, points, labels=None):
    labels = np.zeros(len(points), dtype=int) if labels is None else labels
    rows = [
        (0, point_id, int(label), *map(float, point))
        for point_id, (label, point) in enumerate(zip(labels, points))
    ]
    return checkpoint(
        create_small_table(
            spark,
            rows,
            "set_no int, id bigint, cluster int, x double, y double, z double",
        )
    )


def make_blobs(spread=0.3):
    rng = np.random.default_rng(5)
    return np.vstack(
        [rng.normal(centre, spread, (size, 3)) for centre, size in BLOBS.items()]
    )


def test_segments_are_recovered_and_ordered_by_size_regardless_of_partitioning(spark):
    points_df = table(spark, np.vstack([make_blobs(), [(5000, 0, 0)]]))
    roles = dict.fromkeys(FEATURES, "impute")
    model, repartitioned_model = (
        fit_segment_model(df, 4, roles=roles)
        for df in (points_df, points_df.repartition(3, "x"))
    )
    np.testing.assert_allclose(model.centres, [*BLOBS, (5000, 0, 0)], atol=0.05)
    np.testing.assert_allclose(
        repartitioned_model.centres, model.centres, rtol=0, atol=1e-12
    )


def test_rare_points_missing_from_coreset_get_centroids(spark):
    points_df = table(
        spark, [(1.2, 0, 0)] * 3000 + [(-1.2, 0, 0)] * 3000 + [(0, 1.2, 0)]
    )
    fits = fit_kmeans(points_df, FEATURES, [3, 4], KMeansSettings(coreset_size=10))
    assert [sorted(fits[0, k].sizes) for k in (3, 4)] == [
        [1, 3000, 3000],
        [0, 1, 3000, 3000],
    ]


def test_gap_statistic_selects_true_cluster_count(spark):
    assert collect_sorted_tuples(
        gap_statistic(table(spark, make_blobs()), FEATURES, range(2, 6)).where(
            "chosen"
        ),
        "k",
    ) == [(3,)]


def test_ties_resolve_to_lowest_segment_id_and_empty_segments_are_preserved(spark):
    model = SegmentModel(
        UNSCALED, [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [50.0, 50.0, 50.0]]
    )
    points_df = table(spark, [(0, 0, 0), (2, 0, 0), (-3, 0, 0)])
    assert collect_sorted_tuples(model.assign(points_df), "id", "cluster") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
    refined = refine_centres(points_df, model)
    assert (refined.model.centres, refined.sizes, refined.passes) == (
        [[1, 0, 0], [-3, 0, 0], [50] * 3],
        [2, 1, 0],
        2,
    )


def test_segment_model_round_trips_and_reports_missing_features(spark, tmp_path):
    model = SegmentModel(UNSCALED, [[0.1, 1 / 3, -2e-7], [4.0, 5.0, 6.0]])
    model.save(spark, str(tmp_path))
    assert SegmentModel.load(spark, str(tmp_path)) == model
    with pytest.raises(MissingColumnError, match="y, z"):
        model.assign(spark.range(1).toDF("x"))


def test_silhouette_scores_match_worked_example(spark):
    points_df = table(
        spark,
        [(0, 0, 0), (1, 0, 0), (4, 0, 0), (6, 0, 0), (900, 0, 0)],
        labels=[0, 0, 1, 1, 2],
    )
    overall, _, _, singleton = collect_sorted_tuples(
        segment_silhouette(points_df, FEATURES)
    )
    assert (overall, singleton) == ((-1, 5, pytest.approx(0.653734 * 4 / 5)), (2, 1, 0))
    _, next_clusters, scores = zip(
        *collect_sorted_tuples(
            squared_silhouette(points_df, FEATURES), "id", "next_cluster", "silhouette"
        )
    )
    assert (next_clusters, sum(scores)) == (
        (1, 1, 0, 0, 1),
        pytest.approx(0.862892 * 4),
    )


def test_silhouette_estimates_are_robust_to_heavy_tails_and_duplicates(spark):
    rng = np.random.default_rng(6)
    points = make_blobs(spread=2) + rng.standard_cauchy((6000, 3)) * 0.3
    points[:2000] = (1, 1, 1)
    labels = np.repeat([0, 1, 2], list(BLOBS.values()))
    scores, _ = brute_force.silhouette_scores(
        np.sqrt(brute_force.squared_distances(points, points)), labels
    )
    expected = [
        scores.mean(),
        *(scores[labels == segment].mean() for segment in range(3)),
    ]
    estimates = [
        row[-1]
        for row in collect_sorted_tuples(
            segment_silhouette(table(spark, points, labels), FEATURES)
        )
    ]
    assert estimates == pytest.approx(expected, abs=0.005)


def test_halving_silhouette_error_quadruples_coreset_size():
    assert coreset_size(0.01) == pytest.approx(4 * coreset_size(0.02), abs=4)
