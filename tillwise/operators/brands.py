"""Brand reports that depend only on visits: units, preferences, margins and shelf prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr, finite
from tillwise.operators.distribution import Distribution
from tillwise.operators.profiles import ALL_VISITS, PURCHASES
from tillwise.operators.visits import IS_PURCHASE, valid_visits
from tillwise.schema import BRAND_CODES, PRICE_COLUMNS

# Assumed unit cost as a fraction of the brand's mean shelf price.
COST_FACTOR = 0.6


def customer_brand_quantity(visits: DataFrame) -> DataFrame:
    """Sum units per customer and brand. ``is_top`` flags the top brand by units, breaking ties by lowest code."""
    purchases = ALL_VISITS.select(valid_visits(visits)).where(IS_PURCHASE)
    units_expr = array_expr(
        f"sum(if(id_marca = {brand}, cantidad, NULL))" for brand in BRAND_CODES
    )
    return (
        purchases.groupBy("id")
        .agg(F.expr(f"{units_expr} AS units"))
        .selectExpr("id", "units", "posexplode(units) AS (id_marca, cantidad_cum)")
        .where("cantidad_cum IS NOT NULL")
        .selectExpr(
            "* EXCEPT (units)",
            "id_marca = array_position(units, array_max(units)) - 1 AS is_top",
        )
    )


def brand_modes(visits: DataFrame) -> DataFrame:
    """Return each customer's most frequently purchased brands, with one row per tied brand."""
    counts_expr = array_expr(f"count_if(id_marca = {brand})" for brand in BRAND_CODES)
    return (
        PURCHASES.select(valid_visits(visits))
        .groupBy("id")
        .agg(F.expr(f"{counts_expr} AS counts"))
        .selectExpr("id", "counts", "posexplode(counts) AS (id_marca, n_purchases)")
        .where("n_purchases = array_max(counts)")
        .selectExpr(
            "* EXCEPT (counts)",
            "size(counts) - size(array_remove(counts, n_purchases)) AS n_tied",
        )
    )


def brand_share(visits: DataFrame) -> DataFrame:
    """Return the units sold per brand and their percentage of total units."""
    units_expr = array_expr(
        f"sum(if(id_marca = {brand}, cantidad, NULL))" for brand in BRAND_CODES
    )
    return (
        valid_visits(visits)
        .where(IS_PURCHASE)
        .selectExpr(f"{units_expr} AS brand_units", "sum(cantidad) AS all_units")
        .selectExpr("posexplode(brand_units) AS (id_marca, units)", "all_units")
        .where("units IS NOT NULL")
        .selectExpr(
            "id_marca", "units", "try_divide(100D * units, all_units) AS share_pct"
        )
    )


def brand_margins(visits: DataFrame, cost_factor: float = COST_FACTOR) -> DataFrame:
    """Return each brand's mean shelf price over all valid visits, split into unit cost and margin."""
    mean_prices_expr = array_expr(
        f"avg({finite(price_col)})" for price_col in PRICE_COLUMNS
    )
    return (
        valid_visits(visits)
        .selectExpr(f"{mean_prices_expr} AS means")
        .selectExpr("posexplode(means) AS (position, mean_price)")
        .selectExpr(
            "position + 1 AS id_marca",
            "mean_price",
            f"{cost_factor!r}D * mean_price AS unit_cost",
        )
        .selectExpr("*", "mean_price - unit_cost AS unit_margin")
    )


def add_unit_cost(df: DataFrame, margins: DataFrame) -> DataFrame:
    """Join ``unit_cost`` from ``brand_margins``, which has one row per brand and is safe to broadcast."""
    return df.join(F.broadcast(margins.select("id_marca", "unit_cost")), "id_marca")


def shelf_price_histograms(visits: DataFrame) -> DataFrame:
    """Compute each brand's shelf price histograms for all visits and visits with any purchase, using shared bins."""
    distribution = Distribution(_shelf_price_counts(visits), ["id_marca"])
    return distribution.histogram(_split_counts_by_population(distribution.counts))


def shelf_price_densities(visits: DataFrame) -> DataFrame:
    """Estimate each brand's shelf price density for all visits and visits with any purchase.

    Each population uses its own range and bandwidth.
    """
    return Distribution(
        _split_counts_by_population(_shelf_price_counts(visits)),
        ["id_marca", "population"],
    ).density()


def _shelf_price_counts(visits: DataFrame) -> DataFrame:
    return (
        valid_visits(visits)
        .selectExpr(
            "incidencia_compra",
            f"posexplode({array_expr(map(finite, PRICE_COLUMNS))}) AS (position, value)",
        )
        .groupBy(F.expr("position + 1 AS id_marca"), "value")
        .agg(F.expr("count(*) AS n"), F.expr(f"count_if({IS_PURCHASE}) AS n_purchases"))
    )


def _split_counts_by_population(counts: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'all', n, 'purchases', n_purchases) AS (population, n)"
    return counts.selectExpr("id_marca", "value", unpivot_expr).where("n > 0")
