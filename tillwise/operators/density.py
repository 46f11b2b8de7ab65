"""Gaussian kernel density estimation without cross-joining values and grid points.

For a value ``t`` bandwidths and a grid point ``z`` bandwidths from the centre of a narrow cell, the kernel is
``exp(-z^2/2) exp(-t^2/2) exp(z t)``. A Taylor expansion of the last factor reduces each cell to a few sums over
``t``, so only cells are paired with grid points (the fast Gauss transform of Greengard and Strain, 1991).
The relative error is about 1e-11.
"""

from collections.abc import Sequence
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS_PER_BANDWIDTH = 64
_SERIES_TERMS = 10
# Distance in bandwidths at which the kernel underflows to exactly 0 in double precision.
_KERNEL_REACH = 39


def kernel_density(
    counts: DataFrame, grids: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    """Estimate each group's density from value counts, returning ``(*keys, point_no, x, density)``.

    ``grids`` has one row per group, with its ``n_values``, the ``origin`` and ``spread`` of its grid, and its
    ``bandwidth``.
    """
    keys = list(keys)
    max_index = n_points - 1
    powers = range(_SERIES_TERMS)
    cell_moments = (
        counts.join(grids, keys)
        .selectExpr(*keys, "n", "(value - origin) / bandwidth AS place")
        .selectExpr(
            "*",
            f"rint(place * {_CELLS_PER_BANDWIDTH}) / {_CELLS_PER_BANDWIDTH} AS cell",
        )
        .selectExpr("*", "place - cell AS t")
        .selectExpr("*", "n * exp(-t * t / 2) AS weight")
        .groupBy(*keys, "cell")
        .agg(
            *(
                F.expr(f"sum(weight{' * t' * power}) AS moment_{power}")
                for power in powers
            )
        )
    )

    x_expr = f"(origin + point_no / {max_index} * spread)"
    start_index = f"int(greatest(floor((cell - {_KERNEL_REACH}) * bandwidth / spread * {max_index}), 0))"
    end_index = f"int(least(ceil((cell + {_KERNEL_REACH}) * bandwidth / spread * {max_index}), {max_index}))"
    taylor_series = " + ".join(
        f"{'z * ' * power}moment_{power} / {factorial(power)}D" for power in powers
    )
    kernel_sums = (
        cell_moments.join(grids, keys)
        .selectExpr("*", f"explode(sequence({start_index}, {end_index})) AS point_no")
        .selectExpr("*", f"({x_expr} - origin) / bandwidth - cell AS z")
        .groupBy(*keys, "point_no")
        .agg(F.expr(f"sum(exp(-z * z / 2) * ({taylor_series})) AS kernel_sum"))
    )
    density_expr = "coalesce(kernel_sum, 0D) / (n_values * bandwidth * sqrt(2 * pi()))"
    return (
        grids.selectExpr("*", f"explode(sequence(0, {max_index})) AS point_no")
        .join(kernel_sums, [*keys, "point_no"], "left")
        .selectExpr(*keys, "point_no", f"{x_expr} AS x", f"{density_expr} AS density")
    )
