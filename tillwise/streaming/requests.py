"""Score and count requests as they arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import side_by_side
from tillwise.functions.time import truncate_to_utc_hour
from tillwise.models.releases import StoredModels
from tillwise.schema import LONG, REQUEST_SCHEMA, STRING, TIMESTAMP, make_schema
from tillwise.sources.requests import (
    ENDPOINTS,
    INSTANCE_SCHEMA,
    parse_requests,
    rejected_requests,
    explode_instances,
)
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import create_small_table
from tillwise.streaming.job import DeduplicationStore, StreamJob, add_to_totals

_RECORD_KEYS = ("request_id", "instance_no", "id")


class RequestJob(StreamJob):
    """Deduplicates and parses requests, and writes those with invalid bodies to ``rejected_requests``."""

    input_schema = REQUEST_SCHEMA

    @abstractmethod
    def handle(self, parsed: DataFrame, batch_id: int) -> None:
        """Handle a batch of deduplicated, parsed requests."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_store = DeduplicationStore(self.log("seen_requests"), "request_id")
        parsed = checkpoint(parse_requests(dedup_store.unseen(batch, batch_id)))
        with side_by_side(self.spark) as submit:
            submit(dedup_store.record, parsed, batch_id)
            submit(
                self.log("rejected_requests").append,
                rejected_requests(parsed),
                batch_id,
            )
            self.handle(parsed, batch_id)


class ScoringJob(RequestJob):
    """Appends a row to ``scores`` for each instance sent to the job's endpoint."""

    endpoint: str

    @abstractmethod
    def score(self, instances: DataFrame) -> DataFrame:
        """Score the instances. Scoring is stateless, so it also works on batch input."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch.where(f"endpoint = '{self.endpoint}'"), batch_id)

    def handle(self, parsed: DataFrame, batch_id: int) -> None:
        self.log("scores").append(self.score(explode_instances(parsed)), batch_id)

    def result(self) -> DataFrame:
        empty_instances = explode_instances(
            parse_requests(create_small_table(self.spark, [], REQUEST_SCHEMA))
        )
        return self.log("scores").read(self.score(empty_instances).schema)


class SegmentScoringJob(ScoringJob):
    """Scales each instance's raw features and assigns its segment."""

    endpoint = "segment"

    def __init__(self, spark: SparkSession, model_dir: str, output_dir: str):
        super().__init__(spark, output_dir)
        self._segments = StoredModels.open(spark, model_dir).segments()

    def score(self, instances: DataFrame) -> DataFrame:
        features = [
            name for name in INSTANCE_SCHEMA.names if name in self._segments.features
        ]
        return self._segments.assign(instances).selectExpr(
            *_RECORD_KEYS, *features, "cluster"
        )


class PriceScoringJob(ScoringJob):
    """Predicts prices for instances that already have a segment and scaled features."""

    endpoint = "price"

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        output_dir: str,
        version: int | None = None,
    ):
        super().__init__(spark, output_dir)
        self._prices = StoredModels.open(spark, model_dir, version).prices()

    def score(self, instances: DataFrame) -> DataFrame:
        return instances.select(
            *_RECORD_KEYS, "cluster", "id_marca", self._prices.price().alias("precios")
        )


class RoutedScoringJob(ScoringJob):
    """Assigns each instance a segment from its raw features, then predicts its price with that segment's model."""

    endpoint = "routed"

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        output_dir: str,
        version: int | None = None,
    ):
        super().__init__(spark, output_dir)
        self._segments, self._prices = StoredModels.open(
            spark, model_dir, version
        ).load()

    def score(self, instances: DataFrame) -> DataFrame:
        segmented = self._segments.assign(instances)
        return segmented.select(
            *_RECORD_KEYS, "cluster", "id_marca", self._prices.price().alias("precio")
        )


class RequestTrafficJob(RequestJob):
    """Maintains ``hourly_traffic``: counts of requests, rejected bodies and instances per UTC hour and route."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = make_schema(
            hour_start=TIMESTAMP,
            route=STRING,
            n_requests=LONG,
            n_rejected=LONG,
            n_instances=LONG,
        )
        self._traffic = self.keyed_table(
            "hourly_traffic", schema, "hour_start", "route"
        )

    def handle(self, parsed: DataFrame, batch_id: int) -> None:
        deltas = parsed.selectExpr(
            f"{truncate_to_utc_hour('received_at')} AS hour_start",
            f"if(endpoint IN {ENDPOINTS}, endpoint, 'other') AS route",
            "1L AS n_requests",
            "bigint(instances IS NULL) AS n_rejected",
            "bigint(coalesce(array_size(instances), 0)) AS n_instances",
        )
        add_to_totals(self._traffic, deltas, batch_id, count="n_requests")

    def result(self) -> DataFrame:
        return self._traffic.read()
