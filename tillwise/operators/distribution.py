"""Exact quantiles, moments, histograms and densities, all computed from counts of distinct values.

Counting first allows map-side aggregation of repeated values, so a value that appears in a third of the rows costs
no more than any other. Spark's built-in exact ``percentile`` would collect each group's values in a single task.
"""

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import TOLERANCE, array_expr, finite, name_at
from tillwise.operators.density import kernel_density
from tillwise.operators.running import quantile_expr, running_totals, totals_by_group
from tillwise.settings import MAX_BROADCAST_ROWS
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import broadcast_if_small, create_small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
WHISKER_IQRS = 1.5
DENSITY_POINTS = 200

# 'low' or 'high' if ``value`` is outside the box-plot fences, otherwise null.
OUTLIER_SIDE = f"CASE WHEN value < low_fence - {TOLERANCE} THEN 'low' WHEN value > high_fence + {TOLERANCE} THEN 'high' END"

# Subtract the group mean first. Raw power sums suffer catastrophic cancellation for large values such as card numbers.
_DEVIATION = "(value - try_divide(mass_total, present_total))"
_MOMENTS = (
    "sum(present) AS n",
    "sum(n - present) AS n_missing",
    "try_divide(sum(mass), sum(present)) AS mean",
    f"if(sum(present) > 1, sqrt(sum(n * pow({_DEVIATION}, 2)) / (sum(present) - 1)), NULL) AS std",
    *(
        f"try_divide(sum(n * pow({_DEVIATION}, {power})), sum(present)) AS m{power}"
        for power in (2, 3, 4)
    ),
    "min(value) AS min_value",
    "max(value) AS max_value",
)


def value_counts(
    df: DataFrame, columns: Sequence[str], *, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Count the values of multiple columns in one scan, returning ``(*by, column_name, value, n)``.

    Non-finite values count as null. Without ``by``, every column has a row even if the input is empty.
    """
    unpivoted = df.selectExpr(
        *by,
        f"{weight} AS n",
        f"posexplode({array_expr(map(finite, columns))}) AS (column_no, value)",
    )
    counts = unpivoted.groupBy(*by, "column_no", "value").agg(F.expr("sum(n) AS n"))
    counts = counts.selectExpr(
        *by, f"{name_at(columns, 'column_no')} AS column_name", "value", "n"
    )
    if by:
        return counts
    placeholder_rows = [(column, None, 0) for column in columns]
    schema = "column_name string, value double, n bigint"
    return counts.union(
        create_small_table(df.sparkSession, placeholder_rows, schema).coalesce(1)
    )


class Distribution:
    """The distribution of a value within each group, given as rows of ``(*keys, value, n)``.

    The counts are computed once. Nulls are ignored, and statistics that are not selected downstream are pruned
    from the plan. ``max_groups`` is an upper bound on the number of groups, if one is known without counting.
    Set ``small_groups`` when each group fits in one task, to summarise the counts within their existing partitions.
    """

    def __init__(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        max_groups: int | None = None,
        small_groups: bool = False,
    ):
        self.keys = list(keys)
        self._max_groups = max_groups
        self._running_totals = totals_by_group if small_groups else running_totals
        counts = counts if small_groups else checkpoint(counts)
        self.counts = counts.where("value IS NOT NULL")
        self._measured = counts.selectExpr(
            "*", "if(value IS NULL, 0L, n) AS present", "nvl(value * n, 0D) AS mass"
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        *,
        by: Sequence[str] = (),
        weight: str = "1L",
    ) -> Self:
        """Build one distribution per ``by`` group and ``column_name``."""
        counts = value_counts(df, columns, by=by, weight=weight)
        return cls(counts, [*by, "column_name"], None if by else len(columns))

    def for_join(self, stats: DataFrame) -> DataFrame:
        """Mark a table with one row per group for broadcast if ``max_groups`` or its row count is small enough."""
        is_known_small = (
            self._max_groups is not None
            and self._max_groups <= MAX_BROADCAST_ROWS.of(stats.sparkSession)
        )
        return F.broadcast(stats) if is_known_small else broadcast_if_small(stats)

    def moments(self) -> DataFrame:
        """Return per-group counts, mean, sample standard deviation, central moments ``m2`` to ``m4``, min and max."""
        totals = self._measured.groupBy(*self.keys).agg(
            F.expr("sum(present) AS present_total"), F.expr("sum(mass) AS mass_total")
        )
        with_totals = self._measured.join(self.for_join(totals), self.keys)
        return with_totals.groupBy(*self.keys).agg(*map(F.expr, _MOMENTS))

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return the ``moments``, the named quantiles and the ``mode``, breaking ties by smallest value."""
        agg_exprs = [
            *_MOMENTS,
            *(
                f"{quantile_expr('value', 'present', level)} AS {name}"
                for name, level in quantiles.items()
            ),
            "min_by(value, struct(-present, value)) AS mode",
        ]
        ranked = self._running_totals(
            self._measured, self.keys, ["value"], ["present", "mass"]
        )
        return ranked.groupBy(*self.keys).agg(*map(F.expr, agg_exprs))

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, quartiles and max."""
        return self.summary().select(
            *self.keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
        )

    def fences(self) -> DataFrame:
        """Return the quartiles and the box-plot fences, 1.5 interquartile ranges below Q1 and above Q3."""
        fence_offset = f"{WHISKER_IQRS}D * (q75 - q25)"
        return self.summary().selectExpr(
            *self.keys,
            *QUARTILES,
            f"q25 - {fence_offset} AS low_fence",
            f"q75 + {fence_offset} AS high_fence",
        )

    def box(self) -> DataFrame:
        """Return box-plot statistics: quartiles, whiskers (min and max within the fences) and the outlier count."""
        with_fences = self._measured.join(self.for_join(self.fences()), self.keys)
        flagged = with_fences.selectExpr("*", f"{OUTLIER_SIDE} AS side")
        return flagged.groupBy(*self.keys).agg(
            F.expr("sum(present) AS n"),
            *(F.expr(f"max({name}) AS {name}") for name in QUARTILES),
            F.expr("min(if(side IS NULL, value, NULL)) AS low_whisker"),
            F.expr("max(if(side IS NULL, value, NULL)) AS high_whisker"),
            F.expr("sum(if(side IS NULL, 0L, present)) AS n_outliers"),
        )

    def bins(self) -> DataFrame:
        """Compute equal-width bins per group, using the larger of the Sturges and Freedman-Diaconis bin counts."""
        value_range = "(max_value - min_value)"
        freedman_diaconis = f"if(q75 - q25 < {TOLERANCE}, 0D, {value_range} * pow(n, 1D / 3) / (2 * (q75 - q25)))"
        n_bins = f"ceil(greatest(log2(n) + 1, {freedman_diaconis}) - {TOLERANCE})"
        return self.summary().selectExpr(
            *self.keys,
            "min_value AS origin",
            f"{n_bins} AS n_bins",
            f"if({value_range} < {TOLERANCE}, 0D, {value_range} / {n_bins}) AS width",
        )

    def histogram(self, counts: DataFrame | None = None) -> DataFrame:
        """Return the non-empty histogram bins of each group.

        If ``counts`` is given, its values are assigned to this distribution's bins. It may have extra key columns.
        """
        counts = self.counts if counts is None else counts
        keys = [column for column in counts.columns if column not in ("value", "n")]
        bin_no = f"if(width = 0, 0L, least(floor((value - origin) / width + {TOLERANCE}), n_bins - 1))"
        return (
            counts.join(self.for_join(self.bins()), self.keys)
            .groupBy(*keys, "origin", "width", F.expr(f"{bin_no} AS bin_no"))
            .agg(F.expr("sum(n) AS n"))
            .selectExpr(
                *keys,
                "bin_no",
                "origin + bin_no * width AS bin_start",
                "origin + bin_no * width + width AS bin_end",
                "n",
            )
        )

    def density(self, points: int = DENSITY_POINTS) -> DataFrame:
        """Estimate the Gaussian kernel density on an evenly spaced grid over each group's range.

        The bandwidth follows Scott's rule. Groups with fewer than two distinct values produce no rows.
        """
        grids = (
            self.moments()
            .where(f"n >= 2 AND max_value - min_value >= {TOLERANCE}")
            .selectExpr(
                *self.keys,
                "n AS n_values",
                "min_value AS origin",
                "max_value - min_value AS spread",
                "std * pow(n, -0.2D) AS bandwidth",
            )
        )
        return kernel_density(self.counts, broadcast_if_small(grids), self.keys, points)
