"""Rank price model features by split-count importance."""

from pyspark.sql import DataFrame

# Features are selected while their cumulative share of splits is strictly below this threshold.
CUMULATIVE_IMPORTANCE_THRESHOLD = 0.85


def feature_importance(
    features: DataFrame,
    trees: DataFrame,
    threshold: float = CUMULATIVE_IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Rank every row of ``features`` by its split count in ``trees``. Unused features have importance 0."""
    splits = trees.selectExpr("cluster_no", "explode(nodes.feature) AS feature")
    split_counts = features.join(
        splits.groupBy(*splits.columns).count(), splits.columns, "left"
    )
    return rank_features(
        split_counts.selectExpr(
            "cluster_no AS cluster", "feature", "coalesce(count, 0) AS importance"
        ),
        threshold,
    )


def rank_features(
    importances: DataFrame, threshold: float = CUMULATIVE_IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Add rank, cumulative importance, cumulative share and a selection flag within each segment."""
    window_spec = "PARTITION BY cluster ORDER BY importance DESC, feature"
    return (
        importances.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS rank_no",
            f"sum(importance) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS cum_importance",
        )
        .selectExpr(
            "*",
            "try_divide(cum_importance, sum(importance) OVER (PARTITION BY cluster)) AS cum_share",
        )
        .selectExpr("*", f"coalesce(cum_share < {threshold!r}D, false) AS selected")
    )
