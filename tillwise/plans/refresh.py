"""Incrementally refresh stored visits, profiles and predictions from a visit feed.

The base visit table is never rewritten: feed records are stored as deltas on top of it, in ``store_dir``.
Derived tables are updated before those deltas are committed. If the job fails in between, the feed remains
unapplied and a retry recomputes the same rows. Reapplying a committed feed is a no-op.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import side_by_side
from tillwise.models.releases import StoredModels
from tillwise.operators.feed import FeedChanges
from tillwise.operators.heavy_cards import SkewedCustomers, join_visits_to_customers
from tillwise.operators.history import VisitHistory
from tillwise.operators.pricing import predict_visit_prices, explode_price_bundles
from tillwise.schema import FEED_SCHEMA
from tillwise.sources.filesystem import join_path
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.tables import read_feed, read_visits


class DerivedTable(ABC):
    """A stored table whose rows for a customer depend only on that customer's visits.

    The ``touched`` column flags rows that were recomputed when a feed was applied.
    """

    name: str
    key: str

    @abstractmethod
    def derive(self, history: VisitHistory) -> DataFrame:
        """Compute the rows for the customers in ``history``."""

    @abstractmethod
    def stale_keys(self, feed: FeedChanges, stored_df: DataFrame) -> DataFrame:
        """Return the keys of rows in ``stored_df`` that the feed may have invalidated."""

    def present(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows to the output schema."""
        return stored_df


class ProfilesTable(DerivedTable):
    name, key = "profiles", "id"

    def derive(self, history: VisitHistory) -> DataFrame:
        return history.profiles()

    def stale_keys(self, feed: FeedChanges, stored_df: DataFrame) -> DataFrame:
        return feed.touched_customers


class PredictionsTable(DerivedTable):
    """Predictions stored as bundles of visits with the same prices.

    Keyed by visit to avoid data skew from high-volume customers.
    """

    name, key = "prediction_bundles", "visit_seq"

    def __init__(self, spark: SparkSession, model_dir: str, version: int | None = None):
        self._segments, self._prices = StoredModels.open(
            spark, model_dir, version
        ).load()

    def derive(self, history: VisitHistory) -> DataFrame:
        return predict_visit_prices(history, self._segments, self._prices, bundled=True)

    def stale_keys(self, feed: FeedChanges, stored_df: DataFrame) -> DataFrame:
        return join_visits_to_customers(
            stored_df.select("visit_seq", "id"), feed.touched_customers
        )

    def present(self, stored_df: DataFrame) -> DataFrame:
        return explode_price_bundles(stored_df)


class VisitStore:
    """Visits with all feeds applied, plus their derived tables. Always open a store with the same derived tables."""

    def __init__(
        self,
        spark: SparkSession,
        visits_path: str,
        store_dir: str,
        derived_tables: Sequence[DerivedTable] = (),
    ):
        self._spark = spark
        null_delivery_exprs = [
            "bigint(NULL) AS delivery_id",
            "timestamp(NULL) AS received_at",
        ]
        base_visits = read_visits(spark, visits_path).selectExpr(
            *null_delivery_exprs, "*"
        )
        self._visits = KeyedTable(
            spark,
            join_path(store_dir, "visits"),
            FEED_SCHEMA,
            ["visit_seq"],
            base_visits,
        )
        self._derived = {}
        for table in derived_tables:
            schema = _add_touched_flag(
                table.derive(VisitHistory(base_visits, SkewedCustomers())),
                touched=False,
            ).schema
            self._derived[table] = KeyedTable(
                spark, join_path(store_dir, table.name), schema, [table.key]
            )

    def visits(self) -> DataFrame:
        """Return the latest version of each visit, with its delivery metadata, if any."""
        return self._visits.read()

    def read(self, table: DerivedTable) -> DataFrame:
        return table.present(self._derived[table].read())

    def apply_feed(self, feed_path: str) -> None:
        """Upsert a feed. Derived tables that do not exist yet are first backfilled from the existing visits."""
        existing_visits = self.visits()
        version = self._visits.next_version()
        with side_by_side(self._spark) as submit:
            build_futures = [
                submit(self._build_once, table, existing_visits)
                for table in self._derived
            ]
            feed = FeedChanges.of(
                self._visits, read_feed(self._spark, feed_path), version
            )
            if feed.changes.isEmpty():
                return
            if self._derived:
                history = feed.touched_histories()
                for (table, target), build_future in zip(
                    self._derived.items(), build_futures
                ):
                    updates = _add_touched_flag(table.derive(history), touched=True)
                    build_future.result()
                    target.upsert(
                        updates,
                        target.next_version(),
                        remove=table.stale_keys(feed, target.read()),
                    )
        self._visits.upsert(feed.incoming, version)

    def _build_once(self, table: DerivedTable, visits: DataFrame) -> None:
        target = self._derived[table]
        if target.next_version() == 0:
            target.upsert(
                _add_touched_flag(table.derive(VisitHistory(visits)), touched=False),
                version=0,
            )


def merge_visit_feed(
    spark: SparkSession, visits_path: str, feed_path: str, store_dir: str
) -> DataFrame:
    """Upsert a feed into the stored visits and return all visits."""
    store = VisitStore(spark, visits_path, store_dir)
    store.apply_feed(feed_path)
    return store.visits()


def refresh_profiles(
    spark: SparkSession, visits_path: str, feed_path: str, store_dir: str
) -> DataFrame:
    """Apply a feed, recompute profiles for the affected customers, and return all profiles."""
    return _refresh_table(spark, visits_path, feed_path, store_dir, ProfilesTable())


def refresh_predictions(
    spark: SparkSession,
    visits_path: str,
    feed_path: str,
    model_dir: str,
    store_dir: str,
    version: int | None = None,
) -> DataFrame:
    """Apply a feed, recompute predictions for the affected customers, and return all predictions."""
    return _refresh_table(
        spark,
        visits_path,
        feed_path,
        store_dir,
        PredictionsTable(spark, model_dir, version),
    )


def _refresh_table(
    spark: SparkSession,
    visits_path: str,
    feed_path: str,
    store_dir: str,
    table: DerivedTable,
) -> DataFrame:
    store = VisitStore(spark, visits_path, store_dir, [table])
    store.apply_feed(feed_path)
    return store.read(table)


def _add_touched_flag(df: DataFrame, *, touched: bool) -> DataFrame:
    return df.selectExpr("*", f"{touched} AS touched")
