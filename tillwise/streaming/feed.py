"""Streaming jobs that track demand and model error from the visit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tillwise.concurrency import side_by_side
from tillwise.functions.time import utc_date
from tillwise.models.prices import PriceModels
from tillwise.operators.feed import FeedChanges
from tillwise.operators.modelling import VISIT_COLUMNS, ModellingData
from tillwise.operators.pricing import aggregate_examples, squared_error_expr
from tillwise.operators.visits import IS_BRAND_SALE, add_spend_features
from tillwise.schema import DOUBLE, FEED_SCHEMA, INT, LONG, VISIT_SCHEMA, make_schema
from tillwise.sources.scratch import checkpoint
from tillwise.streaming.job import DeduplicationStore, StreamJob, add_to_totals


class BrandDemandJob(StreamJob):
    """Maintains ``daily_demand``: purchases and units per day, brand and price.

    The latest delivery of each visit is stored, so that a correction can retract the sale it replaces.
    """

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = make_schema(
            dia_visita=INT,
            id_marca=INT,
            precio_compra=DOUBLE,
            n_purchases=LONG,
            units=LONG,
        )
        self._demand = self.keyed_table(
            "daily_demand", schema, "dia_visita", "id_marca", "precio_compra"
        )
        self._winners = self.keyed_table("latest_deliveries", FEED_SCHEMA, "visit_seq")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = FeedChanges.of(
            self._winners, batch, batch_id, recall=VISIT_SCHEMA.names
        )
        with side_by_side(self.spark) as submit:
            submit(self._winners.upsert, changes.incoming, batch_id)
            deltas = self._sales(changes.incoming, sign=1).union(
                self._sales(changes.replaced, sign=-1)
            )
            add_to_totals(self._demand, deltas, batch_id, count="n_purchases")

    def result(self) -> DataFrame:
        return self._demand.read()

    def _sales(self, deliveries: DataFrame, sign: int) -> DataFrame:
        sales = add_spend_features(deliveries).where(IS_BRAND_SALE)
        return sales.selectExpr(
            *self._demand.keys,
            f"{sign}L AS n_purchases",
            f"{sign}L * cantidad AS units",
        )


class PriceErrorJob(StreamJob):
    """Maintains ``daily_errors``: the price models' squared error on purchases in the feed, per UTC day and segment.

    ``customers`` is a static table of segmented profiles that is read for every batch. A correction counts
    as a separate observation.
    """

    input_schema = FEED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        customers: DataFrame,
        models: PriceModels,
        output_dir: str,
    ):
        super().__init__(spark, output_dir)
        self._customers, self._models = customers, models
        schema = make_schema(
            received_day=DateType(), cluster=INT, n=LONG, squared_error=DOUBLE
        )
        self._errors = self.keyed_table(
            "daily_errors", schema, "received_day", "cluster"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_store = DeduplicationStore(self.log("seen_deliveries"), "delivery_id")
        deliveries = checkpoint(dedup_store.unseen(batch, batch_id))
        sales = add_spend_features(deliveries).where(IS_BRAND_SALE)
        sales = sales.selectExpr(
            "id", f"{utc_date('received_at')} AS received_day", *VISIT_COLUMNS
        )
        deltas = (
            aggregate_examples(
                ModellingData(sales, self._customers),
                self._models.features,
                also_by=["received_day"],
            )
            .withColumn("estimate", self._models.price())
            .selectExpr(
                "received_day",
                "cluster",
                "n",
                f"{squared_error_expr('estimate')} AS squared_error",
            )
        )
        with side_by_side(self.spark) as submit:
            submit(dedup_store.record, deliveries, batch_id)
            add_to_totals(self._errors, deltas, batch_id, count="n")

    def result(self) -> DataFrame:
        return self._errors.read().selectExpr(
            "received_day", "cluster", "n", "squared_error / n AS mse"
        )
