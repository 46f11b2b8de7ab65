"""Loading, validating and updating the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import ingest, refresh
from tillwise.queries.folder import feed_path, lines_path, requests_path, visits_path
from tillwise.schema import VISIT_SCHEMA
from tillwise.sources.scratch import new_scratch_dir


def load_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV export lines into typed visit records. Malformed lines are quarantined."""
    return ingest.load_visit_files(
        spark, lines_path(data_dir), new_scratch_dir(spark, "loaded")
    )


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each visit for the feature jobs and report the failing column for invalid rows."""
    return ingest.validate_visits(
        spark, visits_path(data_dir), new_scratch_dir(spark, "validated")
    )


def unpack_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged JSON requests into one typed row per record. Invalid request bodies are quarantined."""
    return ingest.unpack_requests(
        spark, requests_path(data_dir), new_scratch_dir(spark, "requests")
    )


def merge_visit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected visits, and return all visits with the delivery id that last wrote each."""
    store_dir = new_scratch_dir(spark, "store")
    visits = refresh.merge_visit_feed(
        spark, visits_path(data_dir), feed_path(data_dir), store_dir
    )
    return visits.selectExpr(*VISIT_SCHEMA.names, "delivery_id")
