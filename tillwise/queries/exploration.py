"""Exploratory statistics and chart data for visits and purchase profiles."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import brands, statistics
from tillwise.operators.distribution import Distribution
from tillwise.queries.customers import purchase_profile
from tillwise.queries.folder import load_visit_history, requests_path, load_raw_visits
from tillwise.schema import SEGMENT_FEATURES, VISIT_SCHEMA
from tillwise.sources.requests import (
    HAS_RAW_FEATURES,
    parse_requests,
    explode_instances,
)
from tillwise.sources.tables import read_requests

VISIT_MEASURES = tuple(name for name in VISIT_SCHEMA.names if name != "visit_seq")
PROFILE_MEASURES = (
    *SEGMENT_FEATURES,
    "total_dia_max",
    "incidencia_compra_sum",
    "compra_promo_sum",
    "dias_ult_promo_max",
)
RECENCY_AND_PRICE_LEVELS = (
    "dias_ult_compra_median",
    "dias_ult_promo_median",
    "dias_ult_compra_full_max",
    "dias_ult_compra_full_median",
    "precio_compra_median",
    "precio_compra_max",
    "precio_compra_min",
)
CHARTED_MEASURES = (
    "edad",
    "ingreso_anual",
    "total_dia_max",
    "total_dia_min",
    "total_dia_sum",
    "ratio_promo",
    "dias_ult_compra_max",
    *RECENCY_AND_PRICE_LEVELS,
)
VALUE_COUNT_COLUMNS = (
    "genero",
    "nivel_educacion",
    "id_marca_mode",
    "id_marca_max_count",
)


def describe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw visit column."""
    return Distribution.of(load_raw_visits(spark, data_dir), VISIT_MEASURES).describe()


def approx_visit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each raw visit column in a single scan, within a rank error of 0.001."""
    return statistics.approximate_quartiles(
        load_raw_visits(spark, data_dir), VISIT_MEASURES
    )


def describe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and quartiles of each segmentation feature, to choose its scaling."""
    return Distribution.of(
        purchase_profile(spark, data_dir), SEGMENT_FEATURES
    ).describe()


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each column in the raw visits and purchase profiles."""
    visit_info = statistics.column_info(load_raw_visits(spark, data_dir)).selectExpr(
        "'visits' AS dataset", "*"
    )
    profile_info = statistics.column_info(purchase_profile(spark, data_dir)).selectExpr(
        "'profiles' AS dataset", "*"
    )
    return visit_info.union(profile_info)


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90th percentile of the recency and price features across customers."""
    distribution = Distribution.of(
        purchase_profile(spark, data_dir), RECENCY_AND_PRICE_LEVELS
    )
    return distribution.summary({"q90": 0.9}).select("column_name", "n", "q90")


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of each segmentation feature."""
    return statistics.skew_kurtosis(purchase_profile(spark, data_dir), SEGMENT_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric profile columns to identify redundant features."""
    return statistics.correlation_matrix(
        purchase_profile(spark, data_dir), PROFILE_MEASURES
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the charted profile columns, with automatic bin widths."""
    return Distribution.of(
        purchase_profile(spark, data_dir), CHARTED_MEASURES
    ).histogram()


def profile_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves for the charted profile columns."""
    return Distribution.of(
        purchase_profile(spark, data_dir), CHARTED_MEASURES
    ).density()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the numeric profile columns."""
    return Distribution.of(purchase_profile(spark, data_dir), PROFILE_MEASURES).box()


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with values outside the box-plot fences, for review before segmentation."""
    return statistics.outliers(purchase_profile(spark, data_dir), PROFILE_MEASURES)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender, education and preferred brand."""
    return statistics.code_counts(
        purchase_profile(spark, data_dir), VALUE_COUNT_COLUMNS
    )


def shelf_vs_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each brand's shelf price for all visits and for purchases only."""
    return brands.shelf_price_histograms(load_raw_visits(spark, data_dir))


def shelf_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each brand's shelf price for all visits and for purchases only."""
    return brands.shelf_price_densities(load_raw_visits(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the raw features in online scoring requests and the training profiles."""
    requests = read_requests(spark, requests_path(data_dir)).where(HAS_RAW_FEATURES)
    instances = explode_instances(parse_requests(requests))
    return statistics.feature_drift(
        instances, load_visit_history(spark, data_dir).profiles(), SEGMENT_FEATURES
    )
