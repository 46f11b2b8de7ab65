"""Tests for distributions, scaling and demand curves on small datasets with known results."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import collect_sorted_tuples
from tillwise.functions import logistic
from tillwise.models.scaling import Scaling
from tillwise.operators.demand import best_margin_price
from tillwise.operators.demand_curves import demand_curve_points, fit_demand_curves
from tillwise.operators.distribution import Distribution
from tillwise.operators.preprocessing import column_modes, fit_scaling
from tillwise.sources.small_tables import create_small_table

LADDER_COLUMNS = (
    "cluster int, id_marca int, step_no int, precio_compra double,"
    " cantidad bigint, demanda_acum bigint, n_steps bigint, total_units bigint"
)


def columns(spark, **values_by_column):
    return create_small_table(
        spark,
        zip(*values_by_column.values()),
        ", ".join(f"{name} double" for name in values_by_column),
    )


def make_price_ladder(spark, *markets):
    """Build a price ladder for each ``(prices, units)`` pair, as brands 1, 2, ... of segment 0."""
    rows = [
        (
            0,
            brand,
            step + 1,
            float(price),
            int(units[step]),
            int(sum(units[: step + 1])),
            len(prices),
            int(sum(units)),
        )
        for brand, (prices, units) in enumerate(markets, start=1)
        for step, price in enumerate(prices)
    ]
    return create_small_table(spark, rows, LADDER_COLUMNS)


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_quantiles_are_exact_with_heavily_repeated_value(request, session):
    values = np.append(
        np.random.default_rng(0).lognormal(size=2001) + 7e9, [7e9 + 1] * 1000
    )
    df = columns(request.getfixturevalue(session), x=[*values, None, np.nan, np.inf])
    quantiles = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p77": 0.7777, "p100": 1.0}
    (summary,) = collect_sorted_tuples(
        Distribution.of(df, ["x"]).summary(quantiles),
        *quantiles,
        "std",
        "mode",
        "n",
        "n_missing",
    )
    expected = (
        *np.quantile(values, list(quantiles.values())),
        values.std(ddof=1),
        7e9 + 1,
        3001,
        3,
    )
    assert summary == pytest.approx(expected, rel=0, abs=1e-5)


def test_histogram_and_density_handle_constant_columns_and_outliers(spark):
    values_with_outlier = [0.0] * 2000 + [1000.0]
    distribution = Distribution.of(
        columns(spark, constant=[7.0] * 2001, far=values_with_outlier),
        ["constant", "far"],
    )
    bins = collect_sorted_tuples(distribution.histogram(), "column_name", "bin_no", "n")
    assert bins == [("constant", 0, 2001), ("far", 0, 2000), ("far", 11, 1)]
    column_names, grid, density = zip(
        *collect_sorted_tuples(distribution.density(), "column_name", "x", "density")
    )
    bandwidth = np.std(values_with_outlier, ddof=1) * 2001**-0.2
    kernels = np.exp(
        -((np.subtract.outer(grid, values_with_outlier) / bandwidth) ** 2) / 2
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert column_names == ("far",) * 200
    np.testing.assert_allclose(density, kernels.mean(axis=1), atol=1e-300)


def test_scaling_is_fitted_after_imputation_and_does_not_clip(spark):
    values_with_null = [1.0, 2.0, 4.0, 10.0, None]
    roles = {
        "standard": "standard",
        "robust": "robust",
        "range": "normalize",
        "flat": "robust",
        "empty": "robust",
    }
    train_df = columns(
        spark,
        standard=values_with_null,
        robust=values_with_null,
        range=values_with_null,
        flat=[0.0] * 4 + [9.0],
        empty=[None] * 5,
    )
    scaling = fit_scaling(train_df, roles)
    fitted_params = [scale[2:] for scale in scaling.scales]
    assert fitted_params == [
        (3, 4, pytest.approx(10**0.5)),
        (3, 3, 2),
        (3, 1, 9),
        (0, 0, 1),
        (0, 0, 1),
    ]
    test_df = columns(
        spark, standard=[4.0], robust=[np.nan], range=[19.0], flat=[9.0], empty=[None]
    )
    assert collect_sorted_tuples(
        Scaling.from_table(scaling.to_table(spark)).apply(test_df)
    ) == [(0, 0, 2, 9, 0)]


def test_column_modes_breaks_ties_by_smallest_value(spark):
    df = columns(spark, code=[3.0, 1.0, 3.0, 1.0, None, None, None], empty=[None] * 7)
    assert collect_sorted_tuples(column_modes(df, df.columns)) == [
        ("code", 1),
        ("empty", None),
    ]


def test_logistic_fit_recovers_known_parameters():
    x = np.linspace(-2, 2, 30)
    assert logistic.fit(x, 1 / (1 + np.exp(0.5 - 2 * x)), np.ones(30)) == pytest.approx(
        (0.5, -2, 0), abs=1e-5
    )


def test_logistic_fit_minimises_sse_on_irregular_price_ladders():
    rng = np.random.default_rng(3)
    for size in [2, 3, 4, 5, 6, 8, 12, 40] * 25:
        x = np.sort(rng.standard_cauchy(size))
        units = np.floor(rng.lognormal(0.5, 2, size)) + np.eye(size)[-1]
        y = units.cumsum() / units.sum()
        a, b, sse = logistic.fit(x, y, np.ones(size))
        assert sse == pytest.approx(brute_force.logistic_sse(x, y, a, b), abs=1e-12)
        assert sse <= 1e-7 + 1.0001 * brute_force.min_logistic_sse(x, y)


def test_curve_fit_refines_long_ladders_and_returns_null_for_degenerate_ones(spark):
    rng = np.random.default_rng(4)
    long_ladder = np.sort(rng.normal(3, 0.3, 200)), rng.integers(0, 9, 200)
    ladders_df = make_price_ladder(
        spark, long_ladder, ([2.0], [5]), ([1.0, 2.0], [0, 0])
    )
    full_fit_df, refined_fit_df = (
        fit_demand_curves(ladders_df, max_knots) for max_knots in (200, 4)
    )
    errors = [
        [sse for _, sse in collect_sorted_tuples(curves_df, "id_marca", "sse")]
        for curves_df in (full_fit_df, refined_fit_df)
    ]
    assert errors[1] == [pytest.approx(errors[0][0], rel=1e-5), None, None]
    points = collect_sorted_tuples(
        demand_curve_points(refined_fit_df, points=3).where("id_marca > 1")
    )
    assert points == [(0, 3, 0, 1.0, None), (0, 3, 1, 1.5, None), (0, 3, 2, 2.0, None)]


def test_best_margin_price_breaks_ties_by_lowest_price(spark):
    costs_df = create_small_table(
        spark, [(1, 1.0), (2, 9.0)], "id_marca int, unit_cost double"
    )
    best_prices_df = best_margin_price(
        make_price_ladder(spark, ([2.0, 3.0], [5, 5]), ([1.0, 2.0], [1, 1])), costs_df
    )
    assert collect_sorted_tuples(
        best_prices_df, "id_marca", "best_price", "units", "margin"
    ) == [(1, 2.0, 10, 10.0), (2, 2.0, 1, -7.0)]
