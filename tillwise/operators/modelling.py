"""Build the modelling dataset from segmented customers and their visits."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.models.segments import SegmentModel
from tillwise.operators.heavy_cards import SkewedCustomers
from tillwise.operators.history import VisitHistory
from tillwise.operators.visits import ANY_PROMOTION, IS_PURCHASE
from tillwise.schema import PRICE_COLUMNS, PROMO_COLUMNS
from tillwise.sources.scratch import checkpoint

LABEL = "precio_compra"

# Visit-level columns of the modelling table. All others, including demographics, are customer-level.
VISIT_COLUMNS = (
    "incidencia_compra",
    "id_marca",
    "cantidad",
    "ultima_marca_comprada",
    "ultima_cantidad_comprada",
    *PRICE_COLUMNS,
    *PROMO_COLUMNS,
    "compra_promo",
    LABEL,
)


@dataclass(frozen=True)
class ModellingData:
    """The modelling table, held as separate visit and customer DataFrames.

    Joining them repeats about thirty profile columns on every visit. Most jobs can aggregate the visits
    before the join, which also reduces each skewed customer to a few rows.
    """

    visits: DataFrame
    customers: DataFrame
    cards: SkewedCustomers = SkewedCustomers()

    @classmethod
    def of(cls, history: VisitHistory, segmented_customers: DataFrame) -> Self:
        visits = history.visits.selectExpr(
            "visit_seq", "id", "dia_visita", *VISIT_COLUMNS
        )
        return cls(visits, segmented_customers, history.cards)

    @classmethod
    def segmented_by(cls, history: VisitHistory, model: SegmentModel) -> Self:
        return cls.of(history, model.assign(history.profiles()))

    def checkpointed(self) -> Self:
        """Checkpoint the customer profiles to avoid recomputing them on repeated reads."""
        return replace(self, customers=checkpoint(self.customers))

    def where(self, condition: str) -> Self:
        """Filter the visits by a SQL condition."""
        return replace(self, visits=self.visits.where(condition))

    def in_segments(self, segments: Sequence[int]) -> Self:
        return replace(
            self, customers=self.customers.where(F.col("cluster").isin(list(segments)))
        )

    def visit_columns(self, features: Iterable[str]) -> list[str]:
        """Return the features that are visit-level rather than customer-level."""
        customer_columns = set(self.customers.columns)
        return [
            name for name in dict.fromkeys(features) if name not in customer_columns
        ]

    def table(self) -> DataFrame:
        """Return one row per visit of a profiled customer. Columns unused downstream are pruned before the join."""
        return self.cards.join(self.visits, self.customers).selectExpr(
            "visit_seq", *self.customers.columns, *VISIT_COLUMNS
        )

    def grouped(self, columns: Sequence[str], *aggregates: str) -> DataFrame:
        """Aggregate visits by customer and ``columns``, with row count ``n``, then join the customer profiles."""
        return self.cards.fold(self.visits, columns, *aggregates).join(
            hint_shuffle_join(self.customers), "id"
        )


def segment_sizes(data: ModellingData, n_segments: int) -> DataFrame:
    """Count customers, visits and purchases in each of the first ``n_segments`` segments, including empty ones."""
    sizes = (
        data.grouped([], f"count_if({IS_PURCHASE}) AS purchases")
        .groupBy("cluster")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("sum(n) AS n_visits"),
            F.expr("sum(purchases) AS n_purchases"),
        )
    )
    all_segments = sizes.sparkSession.range(n_segments, numPartitions=1).selectExpr(
        "int(id) AS cluster"
    )
    return all_segments.join(sizes, "cluster", "left").fillna(0)


def segment_brand_counts(data: ModellingData) -> DataFrame:
    """Count purchases per segment and brand."""
    purchases = data.where(IS_PURCHASE).grouped(["id_marca"])
    return purchases.groupBy("cluster", "id_marca").agg(F.expr("sum(n) AS n_purchases"))


def segment_promo_response(data: ModellingData) -> DataFrame:
    """Compute each segment's purchase rate and units bought, with and without an in-store promotion."""
    flagged = replace(
        data, visits=data.visits.selectExpr("*", f"{ANY_PROMOTION} AS any_promo")
    )
    return (
        flagged.grouped(
            ["any_promo"],
            f"count_if({IS_PURCHASE}) AS purchases",
            f"sum(if({IS_PURCHASE}, cantidad, 0)) AS bought",
        )
        .groupBy("cluster", "any_promo")
        .agg(
            F.expr("sum(n) AS n_visits"),
            F.expr("sum(purchases) AS n_purchases"),
            F.expr("sum(purchases) / sum(n) AS purchase_rate"),
            F.expr("sum(bought) AS units"),
        )
    )
