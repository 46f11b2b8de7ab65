"""Demand by price, revenue and margin for each market (segment and brand)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.brands import add_unit_cost
from tillwise.operators.modelling import ModellingData
from tillwise.operators.running import running_totals
from tillwise.operators.visits import IS_BRAND_SALE
from tillwise.sources.scratch import checkpoint

MARKET_KEYS = ["cluster", "id_marca"]


def cumulative_demand(data: ModellingData) -> DataFrame:
    """Return units sold per segment, brand and price paid, with a running total in ascending price order.

    Each row also includes its market's number of distinct prices, ``n_steps``, and its ``total_units``.
    """
    sales = data.where(IS_BRAND_SALE).grouped(
        ["id_marca", "precio_compra"], "sum(cantidad) AS bought"
    )
    demand = sales.groupBy(*MARKET_KEYS, "precio_compra").agg(
        F.expr("sum(bought) AS cantidad"), F.expr("1L AS step")
    )
    return running_totals(
        checkpoint(demand), MARKET_KEYS, ["precio_compra"], ["step", "cantidad"]
    ).selectExpr(
        *MARKET_KEYS,
        "int(step_running) AS step_no",
        "precio_compra",
        "cantidad",
        "cantidad_running AS demanda_acum",
        "step_total AS n_steps",
        "cantidad_total AS total_units",
    )


def segment_brand_margin(data: ModellingData, margins: DataFrame) -> DataFrame:
    """Return units, revenue, estimated cost and margin per segment and brand."""
    sales = data.where(IS_BRAND_SALE).grouped(
        ["id_marca"],
        "sum(cantidad) AS bought",
        "sum(precio_compra * cantidad) AS spent",
    )
    totals = sales.groupBy(*MARKET_KEYS).agg(
        F.expr("sum(bought) AS units"), F.expr("sum(spent) AS revenue")
    )
    return add_unit_cost(totals, margins).selectExpr(
        *MARKET_KEYS,
        "units",
        "revenue",
        "units * unit_cost AS cost",
        "revenue - units * unit_cost AS margin",
    )


def best_margin_price(demand: DataFrame, margins: DataFrame) -> DataFrame:
    """Return the observed price that maximises each market's margin, breaking ties by lowest price.

    Assumes that customers would also buy at any price below the one they paid.
    """
    candidates = add_unit_cost(demand, margins).selectExpr(
        "*", "total_units - demanda_acum + cantidad AS units"
    )
    argmax = "max(struct(units * (precio_compra - unit_cost) AS margin, -precio_compra, precio_compra, units)) AS best"
    return (
        candidates.groupBy(*MARKET_KEYS, "unit_cost")
        .agg(F.expr(argmax))
        .selectExpr(
            *MARKET_KEYS,
            "best.precio_compra AS best_price",
            "unit_cost",
            "best.units",
            "best.margin",
        )
    )
