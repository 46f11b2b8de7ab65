"""Data directory layout: input tables and saved models are stored together as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.releases import import_models
from tillwise.operators.history import VisitHistory
from tillwise.sources.filesystem import join_path
from tillwise.sources.scratch import new_scratch_dir
from tillwise.sources.tables import read_visits

# Price model versions stored in a data directory.
PREVIOUS_VERSION, CURRENT_VERSION = 1, 2

LAST_DAY_OF_FIRST_YEAR = 364


def visits_path(data_dir: str) -> str:
    return join_path(data_dir, "visits.parquet")


def feed_path(data_dir: str) -> str:
    return join_path(data_dir, "visit_feed.parquet")


def lines_path(data_dir: str) -> str:
    return join_path(data_dir, "visit_lines.parquet")


def requests_path(data_dir: str) -> str:
    return join_path(data_dir, "scoring_requests.parquet")


def copy_models_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Copy the saved models to a new scratch directory and return its path, for jobs that add models."""
    model_dir = new_scratch_dir(spark, "models")
    import_models(spark, data_dir, model_dir)
    return model_dir


def load_raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_visits(spark, visits_path(data_dir))


def load_visit_history(spark: SparkSession, data_dir: str) -> VisitHistory:
    return VisitHistory(load_raw_visits(spark, data_dir))
