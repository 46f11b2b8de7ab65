"""Missing value imputation and feature scaling."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import preprocessing as operators
from tillwise.plans import preprocessing as plans
from tillwise.queries.customers import purchase_profile
from tillwise.queries.folder import visits_path
from tillwise.schema import CATEGORIES, SEGMENT_ROLES
from tillwise.sources.scratch import checkpoint, new_scratch_dir

# Analysts use two recency columns in addition to the segment model's features.
EXPERIMENT_ROLES = {
    **SEGMENT_ROLES,
    "dias_ult_visita_min": "robust",
    "dias_ult_promo_max": "robust",
}


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's age, income and shelf prices, imputing missing values with the column median."""
    visits = plans.impute_medians(
        spark, visits_path(data_dir), new_scratch_dir(spark, "fill-values")
    )
    return visits.select("visit_seq", *plans.NUMERIC_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's categorical columns, imputing missing values with the column mode."""
    visits = plans.impute_modes(
        spark, visits_path(data_dir), new_scratch_dir(spark, "fill-values")
    )
    return visits.select("visit_seq", *plans.CATEGORICAL_COLUMNS)


def fit_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fill value, offset and scale of each segmentation feature on all customer profiles."""
    return plans.fit_profile_scaling(
        spark, visits_path(data_dir), new_scratch_dir(spark, "scaling")
    )


def approx_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit robust scaling parameters from approximate quartiles (rank error 0.001), for very large customer counts."""
    scaling = plans.fit_approximate_scaling(
        spark, visits_path(data_dir), new_scratch_dir(spark, "scaling")
    )
    return scaling.drop("feature_role")


def scale_purchase_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the purchase profiles using their own statistics, keeping the categorical columns."""
    profiles = checkpoint(
        purchase_profile(spark, data_dir).selectExpr(
            "id", *EXPERIMENT_ROLES, *CATEGORIES
        )
    )
    return operators.fit_scaling(profiles, EXPERIMENT_ROLES).apply(profiles)
