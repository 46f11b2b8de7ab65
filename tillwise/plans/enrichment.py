"""Build enriched visits and customer profiles from raw visits."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import side_by_side
from tillwise.operators.history import VisitHistory
from tillwise.operators.profiles import PURCHASES
from tillwise.plans.ingest import load_visit_files, quarantine_visits
from tillwise.sources.tables import read_visits, write_table


class ProfilingResult(NamedTuple):
    history: VisitHistory
    profiles: DataFrame


def enrich_visits(spark: SparkSession, visits_path: str, output_dir: str) -> DataFrame:
    """Write and return ``enriched_visits``."""
    visits = read_visits(spark, visits_path)
    with side_by_side(spark) as submit:
        submit(quarantine_visits, visits, output_dir)
        return write_table(
            VisitHistory(visits).enriched(), output_dir, "enriched_visits"
        )


def build_profiles(spark: SparkSession, visits_path: str, output_dir: str) -> DataFrame:
    """Write ``enriched_visits`` and ``profiles``, and return the profiles."""
    return enrich_and_profile(read_visits(spark, visits_path), output_dir).profiles


def profile_visit_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Build the same tables as ``build_profiles`` from CSV exports, and write them as CSV with a header."""
    return enrich_and_profile(
        load_visit_files(spark, input_path, output_dir), output_dir, "csv"
    ).profiles


def export_blind_profiles(
    spark: SparkSession, visits_path: str, output_dir: str
) -> DataFrame:
    """Write the purchase profiles without customer IDs to ``blind_profiles`` as CSV."""
    profiles = VisitHistory(read_visits(spark, visits_path)).profiles(PURCHASES)
    return write_table(
        profiles.drop("id"), output_dir, "blind_profiles", file_format="csv"
    )


def enrich_and_profile(
    visits: DataFrame, output_dir: str, file_format: str = "parquet"
) -> ProfilingResult:
    """Write the invalid visits, the enriched visits and the profiles. The visits are shuffled and sorted once."""
    with side_by_side(visits.sparkSession) as submit:
        submit(quarantine_visits, visits, output_dir)
        history = VisitHistory(visits)
        with history.enriched_once() as enriched:
            write_future = submit(
                write_table,
                enriched,
                output_dir,
                "enriched_visits",
                file_format=file_format,
            )
            profiles = write_table(
                history.profiles(), output_dir, "profiles", file_format=file_format
            )
            write_future.result()
    return ProfilingResult(history, profiles)
