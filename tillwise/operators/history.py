"""Customer visit history, the base dataset for every per-customer job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from tillwise.functions.planning import hint_shuffle_join
from tillwise.operators.heavy_cards import SkewedCustomers, join_visits_to_customers
from tillwise.operators.profiles import (
    ALL_VISITS,
    ProfileScope,
    profile_skewed_customers,
    profile_unskewed_customers,
)
from tillwise.operators.recency import (
    RECENCY_COLUMNS,
    add_recency_by_day,
    add_recency_by_visit,
)
from tillwise.operators.visits import add_spend_features
from tillwise.sources.scratch import persisted, stage_as_parquet

# Row types used when applying changes, in their sort order within a visit.
_WITHDRAWAL, _STORED, _ADDED = range(3)


class VisitHistory:
    """Valid visits with spend features, split into skewed and unskewed customers.

    Unskewed customers are shuffled once, by ``id``. Skewed customers' visits are spread across the whole table, so
    they are staged once and then pre-aggregated instead. Both paths produce the same values.
    """

    def __init__(
        self, raw_visits: DataFrame, skewed_customers: SkewedCustomers | None = None
    ):
        self.visits = add_spend_features(raw_visits)
        self.cards = (
            SkewedCustomers.find(raw_visits)
            if skewed_customers is None
            else skewed_customers
        )
        self._of_ordinary = self.cards.dealt(self.cards.ordinary(self.visits), "id")
        self._of_heavy = self.cards.heavy(self.visits)
        self._picked_out: DataFrame | None = None

    def until(self, last_day: int) -> Self:
        """Return the history up to and including ``last_day``."""
        dfs = self.visits, self._of_ordinary, self._of_heavy
        return self._with_visits(*(df.where(f"dia_visita <= {last_day}") for df in dfs))

    def revised(self, deletes: DataFrame, raw_inserts: DataFrame) -> Self:
        """Apply deletes, keyed by ``(id, visit_seq)``, and inserts, returning only the customers in ``deletes``.

        Unskewed customers are updated within their single shuffle. Skew detection for ``self.cards`` must have
        included the inserted visits.
        """
        skewed_customers = self.cards
        columns = self.visits.columns
        inserts = add_spend_features(raw_inserts)
        combined = self.visits.selectExpr("*", f"{_STORED} AS kind")
        for df, kind in ((inserts, _ADDED), (deletes, _WITHDRAWAL)):
            combined = combined.unionByName(
                df.selectExpr("*", f"{kind} AS kind"), allowMissingColumns=True
            )
        window_to = "PARTITION BY id ORDER BY visit_seq, kind ROWS BETWEEN UNBOUNDED PRECEDING AND"
        flagged = skewed_customers.dealt(
            skewed_customers.ordinary(combined), "id"
        ).selectExpr(
            "*",
            f"min(kind) OVER ({window_to} UNBOUNDED FOLLOWING) = {_WITHDRAWAL} AS is_named",
            f"max(if(kind = {_WITHDRAWAL}, visit_seq, NULL)) OVER ({window_to} CURRENT ROW) = visit_seq AS is_gone",
        )
        keep_condition = f"is_named AND (kind = {_ADDED} OR kind = {_STORED} AND is_gone IS NOT TRUE)"
        unskewed = flagged.where(keep_condition).select(*columns)
        if not skewed_customers:
            return self._with_visits(unskewed, unskewed, self._of_heavy)

        skewed_deletes = skewed_customers.heavy(deletes)
        affected = skewed_customers.dealt(
            join_visits_to_customers(
                self._of_heavy, skewed_deletes.select("id").distinct()
            ),
            "visit_seq",
        )
        flagged = affected.join(
            hint_shuffle_join(
                skewed_deletes.selectExpr("visit_seq", "true AS is_gone")
            ),
            "visit_seq",
            "left",
        )
        skewed = (
            flagged.where("is_gone IS NULL")
            .select(*columns)
            .unionByName(skewed_customers.heavy(inserts))
        )
        return self._with_visits(unskewed.union(skewed), unskewed, skewed)

    def enriched(self) -> DataFrame:
        """Return every valid visit with price paid, spend, promotion flag and the four recency counters."""
        return (
            self._ordinary.union(self._heavy(self.visits.columns))
            if self.cards
            else self._ordinary
        )

    @contextmanager
    def enriched_once(self) -> Iterator[DataFrame]:
        """Yield ``enriched()`` with unskewed rows persisted, so profiles reuse them and their partitioning."""
        with persisted(self._ordinary):
            yield self.enriched()

    def profiles(
        self, scope: ProfileScope = ALL_VISITS, situation: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per customer with a purchase. Recency uses all valid visits, regardless of ``scope``.

        If ``situation`` columns are given, the row is repeated for each distinct combination of their values among
        the customer's valid visits.
        """
        return self._roll_up(scope, situation).drop("n_visits")

    def medians(self) -> DataFrame:
        """Return each profiled customer's visit count and six medians, which are exact even for skewed customers."""
        median_columns = [
            f"{column}_median"
            for column in ("total_dia", "precio_compra", *RECENCY_COLUMNS)
        ]
        return self._roll_up(ALL_VISITS, ()).select("id", "n_visits", *median_columns)

    def _with_visits(
        self, visits: DataFrame, unskewed: DataFrame, skewed: DataFrame
    ) -> Self:
        clone = copy(self)
        clone.visits, clone._of_ordinary, clone._of_heavy, clone._picked_out = (
            visits,
            unskewed,
            skewed,
            None,
        )
        vars(clone).pop("_ordinary", None)
        return clone

    @cached_property
    def _ordinary(self) -> DataFrame:
        return add_recency_by_visit(self._of_ordinary)

    def _heavy(self, columns: Sequence[str]) -> DataFrame:
        """Return skewed customers' visits with their recency counters and at least the given columns."""
        if self._picked_out is None or not set(columns) <= set(
            self._picked_out.columns
        ):
            projection = [name for name in self.visits.columns if name in columns]
            self._picked_out = add_recency_by_day(
                stage_as_parquet(self._of_heavy.select(*projection)), self.cards
            )
        return self._picked_out

    def _roll_up(self, scope: ProfileScope, situation: Sequence[str]) -> DataFrame:
        profiles = profile_unskewed_customers(self._ordinary, scope, situation)
        if self.cards:
            profiles = profiles.union(
                profile_skewed_customers(
                    self._heavy([*scope.inputs, *situation]), scope, situation
                )
            )
        return profiles
