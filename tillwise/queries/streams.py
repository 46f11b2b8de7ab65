"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.prediction import load_pricing_inputs
from tillwise.queries.folder import (
    CURRENT_VERSION,
    feed_path,
    requests_path,
    visits_path,
)
from tillwise.sources.scratch import checkpoint, new_scratch_dir
from tillwise.streaming.feed import BrandDemandJob, PriceErrorJob
from tillwise.streaming.requests import (
    PriceScoringJob,
    RequestTrafficJob,
    RoutedScoringJob,
    SegmentScoringJob,
)
from tillwise.streaming.visits import CustomerSegmentationJob, VisitEnrichmentJob


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features and assign a segment for each record sent to the 'segment' endpoint."""
    return SegmentScoringJob(
        spark, data_dir, new_scratch_dir(spark, "stream")
    ).catch_up(requests_path(data_dir))


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each record sent to the 'price' endpoint, using the caller-supplied segment."""
    job = PriceScoringJob(
        spark, data_dir, new_scratch_dir(spark, "stream"), CURRENT_VERSION
    )
    return job.catch_up(requests_path(data_dir))


def stream_routed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a segment to each record sent to the 'routed' endpoint and score it with that segment's price model."""
    job = RoutedScoringJob(
        spark, data_dir, new_scratch_dir(spark, "stream"), CURRENT_VERSION
    )
    return job.catch_up(requests_path(data_dir))


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejected request bodies and records per UTC hour and endpoint."""
    return RequestTrafficJob(spark, new_scratch_dir(spark, "stream")).catch_up(
        requests_path(data_dir)
    )


def stream_enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add spend features and recency counters to incoming visits, recomputing them when late data arrives."""
    return VisitEnrichmentJob(spark, new_scratch_dir(spark, "stream")).catch_up(
        visits_path(data_dir)
    )


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's features and segment as their visits arrive."""
    return CustomerSegmentationJob(
        spark, data_dir, new_scratch_dir(spark, "stream")
    ).catch_up(visits_path(data_dir))


def stream_brand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily purchases and units per brand and price from the visit feed, retracting superseded sales."""
    return BrandDemandJob(spark, new_scratch_dir(spark, "stream")).catch_up(
        feed_path(data_dir)
    )


def stream_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current price models' daily prediction error on purchases from the visit feed."""
    data, models = load_pricing_inputs(
        spark, visits_path(data_dir), data_dir, CURRENT_VERSION
    )
    job = PriceErrorJob(
        spark, checkpoint(data.customers), models, new_scratch_dir(spark, "stream")
    )
    return job.catch_up(feed_path(data_dir))
