"""Market shares, margins and demand curves."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import brands, demand, demand_curves
from tillwise.plans.segmentation import load_modelling_data
from tillwise.queries.folder import load_raw_visits, visits_path


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and market share per brand."""
    return brands.brand_share(load_raw_visits(spark, data_dir))


def brand_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's unit cost and margin from its mean shelf price."""
    return brands.brand_margins(load_raw_visits(spark, data_dir))


def demand_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and cumulative units at each price, per segment and brand."""
    return _load_cumulative_demand(spark, data_dir).drop("n_steps", "total_units")


def segment_brand_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, estimated cost and margin per segment and brand."""
    data = load_modelling_data(spark, visits_path(data_dir), data_dir)
    return demand.segment_brand_margin(data, brands.brand_margins(data.visits))


def best_margin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observed price that maximizes margin, per segment and brand."""
    data = load_modelling_data(spark, visits_path(data_dir), data_dir)
    return demand.best_margin_price(
        demand.cumulative_demand(data), brands.brand_margins(data.visits)
    )


def fit_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve to cumulative demand as a function of price, per segment and brand."""
    curves = demand_curves.fit_demand_curves(_load_cumulative_demand(spark, data_dir))
    return curves.drop("lowest_price", "highest_price", "market_units")


def curve_margin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the margin-maximizing price on each fitted demand curve and the demand elasticity at that price."""
    curves = demand_curves.fit_demand_curves(_load_cumulative_demand(spark, data_dir))
    return demand_curves.curve_margin_price(curves, brand_margins(spark, data_dir))


def demand_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fitted demand curve on a dense, evenly spaced grid of unscaled prices."""
    return demand_curves.demand_curve_points(
        demand_curves.fit_demand_curves(_load_cumulative_demand(spark, data_dir))
    )


def _load_cumulative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.cumulative_demand(
        load_modelling_data(spark, visits_path(data_dir), data_dir)
    )
