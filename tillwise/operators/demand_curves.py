"""Logistic demand curves fitted to the cumulative share of units sold up to each price."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.functions import logistic
from tillwise.functions.numeric import TOLERANCE, array_expr, logistic_response
from tillwise.functions.vectors import to_matrix
from tillwise.operators.brands import add_unit_cost
from tillwise.operators.demand import MARKET_KEYS
from tillwise.operators.running import quantile_expr
from tillwise.schema import DOUBLE, INT, LONG, make_schema
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import broadcast_if_small, fetch, create_small_table

CURVE_POINTS = 100_000
CURVE_SCHEMA = make_schema(
    cluster=INT,
    id_marca=INT,
    n_points=LONG,
    price_shift=DOUBLE,
    price_divisor=DOUBLE,
    a_param=DOUBLE,
    b_param=DOUBLE,
    sse=DOUBLE,
    lowest_price=DOUBLE,
    highest_price=DOUBLE,
    market_units=LONG,
)

# Generate the grid in blocks, since Spark would constant-fold a single range into one huge literal.
_POINTS_PER_BLOCK = 1000
_BISECTION_STEPS = 100
_SCALED_PRICE = "((precio_compra - price_shift) / price_divisor)"
_DEMAND_SHARE = "try_divide(demanda_acum, total_units)"


def fit_demand_curves(demand: DataFrame, initial_knots: int = 1024) -> DataFrame:
    """Fit ``share = 1 / (1 + exp(a + b x))`` per segment and brand, where ``x`` is the robust-scaled price.

    Each market's points are averaged into at most ``initial_knots`` knots for an initial fit in a single task.
    The fit is then refined on all points. Parameters are null for a market with fewer than two prices or no units.
    """
    demand = checkpoint(demand)
    price_scaling = _fit_price_scaling(demand)
    knots = (
        demand.join(broadcast_if_small(price_scaling), MARKET_KEYS)
        .groupBy(
            *price_scaling.columns,
            F.expr(f"(step_no - 1L) * {initial_knots} div n_steps AS knot_no"),
        )
        .agg(
            F.expr(f"avg({_SCALED_PRICE}) AS x"),
            F.expr(f"avg({_DEMAND_SHARE}) AS y"),
            F.expr("count(*) AS weight"),
        )
    )
    arrow_schema = to_arrow_schema(CURVE_SCHEMA)

    def fit_initial_curve(market_knots: pa.Table) -> pa.Table:
        (curve,) = market_knots.slice(0, 1).to_pylist()
        if market_knots.num_rows > 1 and curve["y"] is not None:
            x, y, weights = to_matrix(
                market_knots.sort_by("knot_no").select(["x", "y", "weight"]).columns
            ).T
            curve["a_param"], curve["b_param"], curve["sse"] = logistic.fit(
                x, y, weights
            )
        return pa.Table.from_pylist([curve], arrow_schema)

    curves = fetch(
        knots.groupBy(*MARKET_KEYS).applyInArrow(fit_initial_curve, CURVE_SCHEMA)
    )
    if fitted_curves := [curve for curve in curves if curve["sse"] is not None]:
        _refine_curve_fits(fitted_curves, demand)
    return create_small_table(
        demand.sparkSession, [curve.values() for curve in curves], CURVE_SCHEMA
    )


def demand_curve_points(curves: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Evaluate each curve on an evenly spaced grid from its market's lowest price to its highest."""
    share_expr = logistic_response(
        "((price - price_shift) / price_divisor)", "a_param", "b_param"
    )
    return (
        curves.where("n_points >= 2")
        .selectExpr(
            "*", f"explode(sequence(0, {points - 1}, {_POINTS_PER_BLOCK})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_POINTS_PER_BLOCK}, {points}) - 1)) AS point_no",
        )
        .selectExpr(
            "*",
            f"lowest_price + point_no / {points - 1} * (highest_price - lowest_price) AS price",
        )
        .selectExpr(*MARKET_KEYS, "point_no", "price", f"{share_expr} AS demand_share")
    )


def curve_margin_price(curves: DataFrame, margins: DataFrame) -> DataFrame:
    """Return each curve's most profitable price in the observed range, with its units, margin and price elasticity.

    Assumes that customers would also buy at any lower price, so demand is total units times one minus the cumulative
    share. If demand decreases with price, the margin is unimodal and its maximum is found by bisection. Otherwise,
    the optimal price is an endpoint of the range.
    """

    def share_expr(price: str) -> str:
        return logistic_response(
            f"(({price} - price_shift) / price_divisor)", "a_param", "b_param"
        )

    midpoint = "((ends[0] + ends[1]) / 2)"
    is_margin_rising = f"({midpoint} - unit_cost) * b_param * {share_expr(midpoint)} / price_divisor > -1"
    bisect_step = f"(ends, step) -> if({is_margin_rising}, array({midpoint}, ends[1]), array(ends[0], {midpoint}))"
    peak_price = f"aggregate(sequence(1, {_BISECTION_STEPS}), array(lowest_price, highest_price), {bisect_step})[0]"
    objective = f"price -> struct((1 - {share_expr('price')}) * (price - unit_cost) AS gain, price)"
    best_price = f"array_max(transform(array(lowest_price, {peak_price}, highest_price), {objective})).price"
    units_expr = f"(1 - {share_expr('best_price')}) * market_units"
    return (
        add_unit_cost(curves, margins)
        .selectExpr("*", f"if(b_param IS NULL, NULL, {best_price}) AS best_price")
        .selectExpr(
            *MARKET_KEYS,
            *(
                "price_shift",
                "price_divisor",
                "a_param",
                "b_param",
                "unit_cost",
                "best_price",
            ),
            f"{units_expr} AS units",
            f"{units_expr} * (best_price - unit_cost) AS margin",
            f"best_price * b_param * {share_expr('best_price')} / price_divisor AS elasticity",
        )
    )


def _fit_price_scaling(demand: DataFrame) -> DataFrame:
    """Compute the unweighted median and interquartile range of each market's distinct prices."""
    q25, q50, q75 = (
        quantile_expr("precio_compra", "step", level) for level in (0.25, 0.5, 0.75)
    )
    ranked = demand.withColumnsRenamed(
        {"step_no": "step_running", "n_steps": "step_total"}
    )
    return ranked.groupBy(*MARKET_KEYS).agg(
        F.expr("count(*) AS n_points"),
        F.expr(f"{q50} AS price_shift"),
        F.expr(f"if({q75} - {q25} < {TOLERANCE}, 1D, {q75} - {q25}) AS price_divisor"),
        F.expr("min(precio_compra) AS lowest_price"),
        F.expr("max(precio_compra) AS highest_price"),
        F.expr("max(total_units) AS market_units"),
    )


def _refine_curve_fits(curves: list[dict], demand: DataFrame) -> None:
    """Refine ``curves`` in place on all their points, running one aggregation per iteration for all curves."""
    terms = ("r * r", "s * s", "s * s * x", "s * s * x * x", "s * r", "s * r * x")
    fixed_columns = [*MARKET_KEYS, "price_shift", "price_divisor"]
    schema = "curve_no int, cluster int, id_marca int, price_shift double, price_divisor double, a double, b double"

    def compute_sums(params: np.ndarray) -> np.ndarray:
        param_rows = [
            (i, *(curve[name] for name in fixed_columns), *params[i])
            for i, curve in enumerate(curves)
        ]
        sums = (
            demand.join(
                F.broadcast(
                    create_small_table(demand.sparkSession, param_rows, schema)
                ),
                MARKET_KEYS,
            )
            .selectExpr(
                "*",
                f"{_SCALED_PRICE} AS x",
                f"{logistic_response(_SCALED_PRICE, 'a', 'b')} AS f",
            )
            .selectExpr(
                "curve_no", "x", f"f - {_DEMAND_SHARE} AS r", "f * (1 - f) AS s"
            )
            .groupBy("curve_no")
            .agg(F.expr(f"{array_expr(f'sum({term})' for term in terms)} AS sums"))
        )
        return np.array(
            [
                row["sums"]
                for row in sorted(fetch(sums), key=lambda row: row["curve_no"])
            ]
        )

    initial_params = np.array(
        [(curve["a_param"], curve["b_param"]) for curve in curves]
    )
    params, errors = logistic.minimise(compute_sums, initial_params)
    for curve, (a, b), error in zip(curves, params.tolist(), errors.tolist()):
        curve.update(a_param=a, b_param=b, sse=error)
