"""Fit imputation values and feature scaling parameters.

MLlib's imputer and scalers use approximate quantiles and the sample standard deviation, and zero out
constant columns, so they would produce different segments from the exact statistics used here.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import TOLERANCE, double_literal, finite
from tillwise.models.scaling import FeatureScale, Scaling
from tillwise.operators.distribution import Distribution, value_counts
from tillwise.operators.statistics import approximate_quartiles
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import fetch, create_small_table

# Shift and divisor for each feature role, computed from the statistics of the imputed column.
_SHIFT_AND_DIVISOR = {
    "cat": lambda stats: (0.0, 1.0),
    "impute": lambda stats: (0.0, 1.0),
    "standard": lambda stats: (stats["mean"], stats["m2"] ** 0.5),
    "normalize": lambda stats: (
        stats["min_value"],
        stats["max_value"] - stats["min_value"],
    ),
    "robust": lambda stats: (stats["q50"], stats["q75"] - stats["q25"]),
}


def fill_value(stats: Mapping, role: str) -> float:
    """Return a ``Distribution.summary`` row's mode for the 'cat' role, otherwise its median; 0 if it has no values."""
    return stats["mode" if role == "cat" else "q50"] or 0.0


def fit_scaling(df: DataFrame, roles: Mapping[str, str]) -> Scaling:
    """Fit each feature's fill value, then its role's scaling parameters on the imputed values, in one scan."""
    if unknown_roles := set(roles.values()) - set(_SHIFT_AND_DIVISOR):
        raise ValueError(f"Unknown feature roles: {', '.join(sorted(unknown_roles))}")
    distribution = Distribution.of(df, list(roles))
    stats = _collect_stats_by_column(distribution.summary())
    fill_values = {
        feature: fill_value(stats[feature], role) for feature, role in roles.items()
    }

    fill_counts = [
        (name, fill_values[name], row["n_missing"])
        for name, row in stats.items()
        if row["n_missing"]
    ]
    if any(roles[name] not in ("cat", "impute") for name, _, _ in fill_counts):
        imputed_counts = distribution.counts.union(
            create_small_table(df.sparkSession, fill_counts, distribution.counts.schema)
        )
        stats |= _collect_stats_by_column(
            Distribution(imputed_counts, distribution.keys).summary()
        )

    scales = []
    for feature, role in roles.items():
        shift, divisor = (
            _SHIFT_AND_DIVISOR[role](stats[feature])
            if stats[feature]["n"]
            else (0.0, 1.0)
        )
        scales.append(
            FeatureScale(
                feature,
                role,
                fill_values[feature],
                shift,
                divisor if divisor >= TOLERANCE else 1.0,
            )
        )
    return Scaling(tuple(scales))


def approximate_robust_scaling(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Fit robust scaling from approximate quartiles without shuffling values. Load it with ``Scaling.from_table``."""
    df = checkpoint(df.select(*features))
    quartiles = approximate_quartiles(df, features, rank_error)
    fill_values = {
        name: fill_value(stats, "robust")
        for name, stats in _collect_stats_by_column(quartiles).items()
    }
    fill_map_entries = ", ".join(
        f"'{name}', {double_literal(value)}" for name, value in fill_values.items()
    )
    return (
        approximate_quartiles(
            impute_numeric_columns(df, fill_values), features, rank_error
        )
        .where("n > 0")
        .selectExpr(
            "column_name AS feature",
            "'robust' AS feature_role",
            "n",
            f"map({fill_map_entries})[column_name] AS fill_value",
            "q25",
            "q50 AS shift",
            "q75",
            f"if(q75 - q25 < {TOLERANCE}, 1D, q75 - q25) AS divisor",
        )
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, fill_value)`` with each column's exact median, or null if it has no values."""
    return (
        Distribution.of(df, columns)
        .summary({"fill_value": 0.5})
        .select("column_name", "fill_value")
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, fill_value)`` with each column's mode, breaking ties by the smallest code."""
    mode_expr = F.expr(
        "int(min_by(value, struct(value IS NULL, -n, value))) AS fill_value"
    )
    return value_counts(df, columns).groupBy("column_name").agg(mode_expr)


def impute_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace null or non-finite values with their fill value."""
    imputed_columns = {
        name: F.expr(
            finite(name)
            if value is None
            else f"coalesce({finite(name)}, {double_literal(value)})"
        )
        for name, value in fill_values.items()
    }
    return df.withColumns(imputed_columns)


def impute_categorical_columns(
    df: DataFrame, fill_values: Mapping[str, int | None]
) -> DataFrame:
    """Replace nulls in the given categorical columns with their fill value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(code)) for name, code in fill_values.items()}
    )


def _collect_stats_by_column(statistics: DataFrame) -> dict[str, dict]:
    return {row["column_name"]: row for row in fetch(statistics)}
