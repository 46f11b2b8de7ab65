"""Fit imputation and scaling parameters, and save them for use on new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.history import VisitHistory
from tillwise.operators.preprocessing import (
    approximate_robust_scaling,
    column_medians,
    column_modes,
    impute_categorical_columns,
    impute_numeric_columns,
    fit_scaling,
)
from tillwise.schema import PRICE_COLUMNS, SEGMENT_ROLES
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import fetch
from tillwise.sources.tables import read_visits, write_table

NUMERIC_COLUMNS = ("edad", "ingreso_anual", *PRICE_COLUMNS)
CATEGORICAL_COLUMNS = (
    "genero",
    "estado_civil",
    "nivel_educacion",
    "ocupacion",
    "id_marca",
    "ultima_marca_comprada",
)


def impute_medians(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    columns: Sequence[str] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Impute missing numeric values in visits with column medians, saved as ``median_fill_values``."""
    visits = read_visits(spark, visits_path)
    medians_df = write_table(
        column_medians(visits, columns), model_dir, "median_fill_values"
    )
    return impute_numeric_columns(visits, collect_fill_values(medians_df))


def impute_modes(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Impute missing categorical values in visits with column modes, saved as ``mode_fill_values``."""
    visits = read_visits(spark, visits_path)
    modes_df = write_table(column_modes(visits, columns), model_dir, "mode_fill_values")
    return impute_categorical_columns(visits, collect_fill_values(modes_df))


def collect_fill_values(fill_values_df: DataFrame) -> dict:
    """Collect saved fill values into a dict for ``impute_numeric_columns`` and ``impute_categorical_columns``."""
    return {row["column_name"]: row["fill_value"] for row in fetch(fill_values_df)}


def fit_profile_scaling(
    spark: SparkSession, visits_path: str, model_dir: str
) -> DataFrame:
    """Write and return the ``scaling`` table for the segmentation features. It is empty if there are no profiles."""
    profiles = checkpoint(
        VisitHistory(read_visits(spark, visits_path)).profiles().select(*SEGMENT_ROLES)
    )
    scaling_df = fit_scaling(profiles, SEGMENT_ROLES).to_table(spark)
    return write_table(
        scaling_df.where("false") if profiles.isEmpty() else scaling_df,
        model_dir,
        "scaling",
    )


def fit_approximate_scaling(
    spark: SparkSession, visits_path: str, model_dir: str
) -> DataFrame:
    """Write and return ``robust_scaling`` for features with the 'robust' role, using approximate quartiles."""
    features = [feature for feature, role in SEGMENT_ROLES.items() if role == "robust"]
    profiles = VisitHistory(read_visits(spark, visits_path)).profiles()
    return write_table(
        approximate_robust_scaling(profiles, features), model_dir, "robust_scaling"
    )
