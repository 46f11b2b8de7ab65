"""Per-visit features and per-customer profiles."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audit, brands, profiles
from tillwise.plans import enrichment, refresh
from tillwise.queries.folder import (
    feed_path,
    load_visit_history,
    lines_path,
    load_raw_visits,
    visits_path,
)
from tillwise.sources.scratch import new_scratch_dir


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid visit with the price paid, spend, a promotion flag and four recency counters."""
    return enrichment.enrich_visits(
        spark, visits_path(data_dir), new_scratch_dir(spark, "enriched")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's spend, recency, prices, preferred brand and promotion ratio over all visits."""
    return enrichment.build_profiles(
        spark, visits_path(data_dir), new_scratch_dir(spark, "profiles")
    )


def purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build purchase-only profiles for analysis, so non-purchase visits do not bias prices and spend towards 0."""
    return load_visit_history(spark, data_dir).profiles(profiles.PURCHASES)


def profile_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles from CSV exports, write them to CSV and read them back."""
    return enrichment.profile_visit_files(
        spark, lines_path(data_dir), new_scratch_dir(spark, "csv-profiles")
    )


def export_blind_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchase profiles to CSV without customer ids and read them back."""
    return enrichment.export_blind_profiles(
        spark, visits_path(data_dir), new_scratch_dir(spark, "export")
    )


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct anonymized purchase profiles with a customer count for each."""
    return profiles.distinct_profiles(purchase_profile(spark, data_dir))


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored profiles from the visit feed. Only ``touched`` customers are recomputed."""
    store_dir = new_scratch_dir(spark, "store")
    return refresh.refresh_profiles(
        spark, visits_path(data_dir), feed_path(data_dir), store_dir
    )


def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six medians per profiled customer. Using value counts keeps the rank error at 0 for any visit count."""
    return load_visit_history(spark, data_dir).medians()


def customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each customer for missing or changed demographics, out-of-order visits and profile eligibility."""
    return audit.audit_customers(load_visit_history(spark, data_dir))


def customer_brand_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units purchased per customer and brand, and flag each customer's top brand."""
    return brands.customer_brand_quantity(load_raw_visits(spark, data_dir))


def brand_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased brands, including ties."""
    return brands.brand_modes(load_raw_visits(spark, data_dir))
