"""Upsert new, late-arriving and corrected visits from a change feed. Each delivery is a complete visit record."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.operators.heavy_cards import SkewedCustomers, join_visits_to_customers
from tillwise.operators.history import VisitHistory
from tillwise.settings import MAX_BROADCAST_ROWS
from tillwise.sources.keyed_table import KeyedTable, build_key_filter
from tillwise.sources.scratch import stage_as_parquet
from tillwise.sources.small_tables import broadcast_if_small


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``visit_seq``, keeping the latest ``received_at`` and breaking ties by highest ``delivery_id``.

    Spark keeps only each map task's top-ranked row per visit before the shuffle, so duplicates do not cause skew.
    """
    row_number = F.expr(
        "row_number() OVER (PARTITION BY visit_seq ORDER BY received_at DESC, delivery_id DESC)"
    )
    return feed.withColumn("place", row_number).where("place = 1").drop("place")


@dataclass(frozen=True)
class FeedChanges:
    """The inserts and updates that a feed makes to stored visits.

    Stored visits also have a ``delivery_id``, which is null if the visit never arrived through a feed.
    """

    stored: DataFrame
    # The deliveries to upsert, each with the stored row it replaces, if any, in the ``previous`` struct.
    changes: DataFrame

    @classmethod
    def of(
        cls,
        table: KeyedTable,
        feed: DataFrame,
        version: int,
        recall: Sequence[str] = ("id",),
    ) -> Self:
        """Select deliveries newer than the stored rows, making the upsert idempotent and independent of order.

        The comparison uses the table snapshot before ``version``, reading only the feed's key ranges and the
        ``recall`` columns in addition to the key and ordering columns.
        """
        previous = table.read(version, build_key_filter(feed, "visit_seq")).select(
            "visit_seq",
            F.struct("received_at", "delivery_id", *recall).alias("previous"),
        )
        is_newer = (
            "(received_at, delivery_id) > (previous.received_at, previous.delivery_id)"
        )
        changes = get_latest_deliveries(feed).join(
            hint_shuffle_join(previous), "visit_seq", "left"
        )
        return cls(
            table.read(version),
            stage_as_parquet(
                changes.where(f"previous.delivery_id IS NULL OR {is_newer}")
            ),
        )

    @property
    def incoming(self) -> DataFrame:
        return self.changes.drop("previous")

    @property
    def replaced(self) -> DataFrame:
        return self.changes.where("previous IS NOT NULL").select("previous.*")

    @cached_property
    def touched_customers(self) -> DataFrame:
        """The IDs of customers with an added, removed or updated visit, whether or not the visit is valid."""
        return self._places.select("id").distinct()

    def touched_histories(self) -> VisitHistory:
        """Return all visits of the affected customers after applying the feed.

        For a small feed, a broadcast join filters the visits during the scan. A feed that is too large to broadcast
        is joined in the shuffle that profiling already requires, which moves only the columns that are used.
        """
        if max(
            self.changes.count(), self.touched_customers.count()
        ) > MAX_BROADCAST_ROWS.of(self.stored.sparkSession):
            skewed_customers = SkewedCustomers.find(
                self.stored.select("id").union(self.incoming.select("id"))
            )
            return VisitHistory(self.stored, skewed_customers).revised(
                self._places, self.incoming
            )
        changed = broadcast_if_small(self.changes.select("visit_seq"))
        retained = join_visits_to_customers(self.stored, self.touched_customers).join(
            changed, "visit_seq", "left_anti"
        )
        return VisitHistory(stage_as_parquet(retained.unionByName(self.incoming)))

    @property
    def _places(self) -> DataFrame:
        """The ``(id, visit_seq)`` keys of each changed visit, for both its new and previous customer ID."""
        changed_keys = self.changes.selectExpr(
            "explode(array_distinct(array(id, previous.id))) AS id", "visit_seq"
        )
        return changed_keys.where("id IS NOT NULL")
