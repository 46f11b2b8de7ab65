"""Ingest raw data into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import side_by_side
from tillwise.operators.visits import invalid_visits, valid_visits
from tillwise.sources.requests import (
    parse_requests,
    rejected_requests,
    explode_instances,
)
from tillwise.sources.scratch import checkpoint, persisted
from tillwise.sources.tables import read_requests, read_visits, write_table
from tillwise.sources.visit_files import (
    accepted_visits,
    parse_visit_lines,
    read_visit_lines,
    rejected_lines,
)


def load_visit_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Parse CSV exports into the ``visits`` table and write malformed lines to ``rejected_lines``."""
    with persisted(
        parse_visit_lines(read_visit_lines(spark, input_path))
    ) as parsed_df, side_by_side(spark) as submit:
        submit(write_table, rejected_lines(parsed_df), output_dir, "rejected_lines")
        return write_table(accepted_visits(parsed_df), output_dir, "visits")


def load_visits(
    spark: SparkSession, visits_path: str, output_dir: str, input_format: str
) -> DataFrame:
    """Load visits from a 'parquet' table or 'csv' exports. CSV input is first ingested into ``output_dir``."""
    if input_format == "csv":
        return load_visit_files(spark, visits_path, output_dir)
    if input_format != "parquet":
        raise ValueError(
            f"Visits can be read as 'parquet' or 'csv', not as {input_format!r}"
        )
    return read_visits(spark, visits_path)


def quarantine_visits(visits: DataFrame, output_dir: str) -> DataFrame:
    """Write each invalid record in full to ``invalid_visits``, with the name of the column that failed validation."""
    return write_table(invalid_visits(visits), output_dir, "invalid_visits")


def validate_visits(
    spark: SparkSession, visits_path: str, output_dir: str
) -> DataFrame:
    """Split visits into ``valid_visits`` and ``invalid_visits``, and return each visit's validation result."""
    visits = read_visits(spark, visits_path)
    with side_by_side(spark) as submit:
        invalid_future = submit(quarantine_visits, visits, output_dir)
        valid_df = write_table(valid_visits(visits), output_dir, "valid_visits")
    validation_results = valid_df.unionByName(
        invalid_future.result(), allowMissingColumns=True
    )
    return validation_results.selectExpr(
        "visit_seq", "id", "failed_column IS NULL AS is_valid", "failed_column"
    )


def unpack_requests(
    spark: SparkSession, requests_path: str, output_dir: str
) -> DataFrame:
    """Deduplicate logged requests and return their instances. Invalid requests are written to ``rejected_requests``."""
    parsed_df = checkpoint(parse_requests(read_requests(spark, requests_path)))
    write_table(rejected_requests(parsed_df), output_dir, "rejected_requests")
    return explode_instances(parsed_df)
