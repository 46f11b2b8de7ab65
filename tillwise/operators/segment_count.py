"""Clustering metrics for choosing the number of segments."""

from collections.abc import Sequence
from math import log
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr, double_literal, seeded_uniform
from tillwise.operators.kmeans import KMeansSettings, fit_kmeans, nearest_centres
from tillwise.operators.silhouette import SILHOUETTE_ERROR, euclidean_silhouettes
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import create_small_table

CANDIDATE_K_VALUES = range(2, 15)
REFERENCE_SAMPLE_COUNT = 3

_FIT_COLUMNS = "k int, centres array<array<double>>, inertia double"


def elbow_curve(
    scaled_df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int] = CANDIDATE_K_VALUES,
    settings: KMeansSettings = KMeansSettings(),
    silhouette_error: float = SILHOUETTE_ERROR,
) -> DataFrame:
    """Return the centres, inertia and mean silhouette for each k below the number of distinct feature vectors."""
    spark = scaled_df.sparkSession
    points = checkpoint(scaled_df.selectExpr("0 AS set_no", "id", *features))
    feasible_ks = _get_feasible_k_values(points, features, k_values)
    if not feasible_ks:
        return create_small_table(spark, [], f"{_FIT_COLUMNS}, silhouette double")
    fits = fit_kmeans(points, features, feasible_ks, settings)
    assignments = checkpoint(
        points.withColumn(
            "segments",
            nearest_centres(features, [fits[0, k].centres for k in feasible_ks]),
        )
    )
    silhouettes = (
        euclidean_silhouettes(assignments, features, silhouette_error, settings.seed)
        .groupBy(F.expr(f"{array_expr(feasible_ks)}[grouping_no] AS k"))
        .agg(F.expr("avg(score) AS silhouette"))
    )
    rows = [(k, fits[0, k].centres.tolist(), fits[0, k].inertia) for k in feasible_ks]
    return create_small_table(spark, rows, _FIT_COLUMNS).join(silhouettes, "k")


def gap_statistic(
    scaled_df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int] = CANDIDATE_K_VALUES,
    num_references: int = REFERENCE_SAMPLE_COUNT,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Compute the gap statistic against uniform reference samples (Tibshirani, Walther and Hastie, 2001).

    ``chosen`` marks the k with the largest gap. Ties go to the smallest k.
    """
    points = checkpoint(scaled_df.select("id", *features))
    feasible_ks = _get_feasible_k_values(points, features, k_values)
    rows = []
    if feasible_ks:
        fits = fit_kmeans(
            _add_reference_samples(points, features, num_references, settings.seed),
            features,
            feasible_ks,
            settings,
        )
        ref_log_inertia = {
            k: fmean(
                log(fits[set_no, k].inertia) for set_no in range(1, num_references + 1)
            )
            for k in feasible_ks
        }
        gaps = {k: ref_log_inertia[k] - log(fits[0, k].inertia) for k in feasible_ks}
        best_k = max(feasible_ks, key=lambda k: (gaps[k], -k))
        rows = [
            (
                k,
                fits[0, k].centres.tolist(),
                fits[0, k].inertia,
                ref_log_inertia[k],
                gaps[k],
                k == best_k,
            )
            for k in feasible_ks
        ]
    return create_small_table(
        scaled_df.sparkSession,
        rows,
        f"{_FIT_COLUMNS}, ref_log_inertia double, gap double, chosen boolean",
    )


def _get_feasible_k_values(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int]
) -> list[int]:
    distinct_count = points.select(*features).distinct().count()
    return [k for k in k_values if k < distinct_count]


def _add_reference_samples(
    points: DataFrame, features: Sequence[str], num_references: int, seed: int
) -> DataFrame:
    """Return the points as set 0, plus reference samples of the same size drawn uniformly from each feature's range."""
    lows, highs = points.selectExpr(
        *(array_expr(f"{agg}({name})" for name in features) for agg in ("min", "max"))
    ).first()
    feature_exprs = [
        f"if(set_no = 0, {name}, {double_literal(low)} + {double_literal(high - low)} * {seeded_uniform('id', seed, 'set_no', index)})"
        f" AS {name}"
        for index, (name, low, high) in enumerate(zip(features, lows, highs))
    ]
    replicated_points = points.selectExpr(
        "*", f"explode(sequence(0, {num_references})) AS set_no"
    )
    return replicated_points.selectExpr("set_no", "id", *feature_exprs)
