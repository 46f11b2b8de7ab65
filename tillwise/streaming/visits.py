"""Incrementally update per-visit features and customer segments from visits that may arrive out of order.

A visit affects only the recency counters that follow it in the customer's history, so each customer is recomputed
from their earliest new visit. That usually follows the last known visit, whose counters are kept in the ``cards``
state table. If it arrives late, the stored visits that follow it are recomputed too. Earlier history is not reread.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillwise.concurrency import side_by_side
from tillwise.functions.planning import hint_shuffle_join
from tillwise.models.releases import StoredModels
from tillwise.operators.distribution import value_counts
from tillwise.operators.heavy_cards import SkewedCustomers, join_visits_to_customers
from tillwise.operators.profiles import STATISTICS, statistics_from_counts
from tillwise.operators.recency import (
    RECENCY_COLUMNS,
    RESET_EVENTS,
    add_recency_by_day,
    add_recency_by_visit,
)
from tillwise.operators.visits import (
    all_not_null_expr,
    invalid_visits,
    add_spend_features,
)
from tillwise.schema import (
    DEMOGRAPHICS,
    DOUBLE,
    INT,
    LONG,
    SEGMENT_FEATURES,
    STRING,
    VISIT_SCHEMA,
    make_schema,
)
from tillwise.sources.keyed_table import KeyFilter, build_key_filter
from tillwise.sources.scratch import persisted, stage_as_parquet
from tillwise.streaming.job import StreamJob

_VISIT_FACTS_SCHEMA = make_schema(
    visit_seq=LONG,
    id=LONG,
    dia_visita=INT,
    precio_compra=DOUBLE,
    total_dia=DOUBLE,
    compra_promo=INT,
    incidencia_compra=INT,
    is_complete=BooleanType(),
)
# A stored counter is null until its first reset, which distinguishes "never reset" from a reset on day 0.
_VISIT_RECENCY_SCHEMA = StructType(
    [*_VISIT_FACTS_SCHEMA, *make_schema(**dict.fromkeys(RECENCY_COLUMNS, INT))]
)
_LAST_VISIT_SCHEMA = make_schema(
    dia_visita=INT,
    visit_seq=LONG,
    incidencia_compra=INT,
    compra_promo=INT,
    **dict.fromkeys(RECENCY_COLUMNS, INT),
)
_LAST_COMPLETE_VISIT_SCHEMA = make_schema(
    dia_visita=INT, visit_seq=LONG, edad=INT, ingreso_anual=LONG
)
_VISIT_SORT_KEY = "struct(dia_visita, visit_seq)"

# Each batch rewrites much of the customer state tables, so their runs are compacted early.
_CUSTOMER_STATE_RUNS = 3


class VisitJob(StreamJob):
    """Stores valid visits with their recency counters in ``counted_visits``, and invalid ones in ``invalid_visits``."""

    input_schema = VISIT_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._visits = self.keyed_table(
            "counted_visits", _VISIT_RECENCY_SCHEMA, "dia_visita", "visit_seq"
        )
        state_schema = make_schema(
            id=LONG, last=_LAST_VISIT_SCHEMA, last_complete=_LAST_COMPLETE_VISIT_SCHEMA
        )
        self._cards = self.keyed_table(
            "cards", state_schema, "id", merge_after=_CUSTOMER_STATE_RUNS
        )

    def revise(
        self,
        updated_visits: DataFrame,
        stale_visits: DataFrame,
        customers: DataFrame,
        key_filter: KeyFilter,
        batch_id: int,
    ):
        """Subclass hook called with a batch's new and recomputed visits, the versions they replace, and its customers."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with side_by_side(self.spark) as submit:
            submit(self.log("invalid_visits").append, invalid_visits(batch), batch_id)
            new_visits = add_spend_features(batch).selectExpr(
                "*", f"{all_not_null_expr(DEMOGRAPHICS)} AS is_complete"
            )
            batch_summary = new_visits.groupBy("id").agg(
                F.expr(f"min({_VISIT_SORT_KEY}) AS first_new"),
                F.expr(
                    f"max(if(is_complete, {_struct_expr(_LAST_COMPLETE_VISIT_SCHEMA.names)}, NULL)) AS new_complete"
                ),
            )
            key_filter = (
                build_key_filter(new_visits, "id") if batch_id else lambda df: df
            )
            customers = stage_as_parquet(
                batch_summary.join(
                    hint_shuffle_join(self._cards.read(batch_id, key_filter)),
                    "id",
                    "left",
                )
            )
            stale_visits = self._overtaken(customers, batch_id)
            updated_visits = stage_as_parquet(
                _compute_incremental_recency(
                    new_visits.select(*_VISIT_FACTS_SCHEMA.names),
                    stale_visits,
                    customers,
                )
            )
            submit(self._visits.upsert, updated_visits, batch_id)

            last_visits = updated_visits.groupBy("id").agg(
                F.expr(f"max({_struct_expr(_LAST_VISIT_SCHEMA.names)}) AS last")
            )
            last_complete_visits = customers.selectExpr(
                "id", "greatest(last_complete, new_complete) AS last_complete"
            )
            submit(
                self._cards.upsert,
                last_visits.join(hint_shuffle_join(last_complete_visits), "id"),
                batch_id,
            )
            self.revise(
                updated_visits, stale_visits, last_complete_visits, key_filter, batch_id
            )

    def _overtaken(self, customers: DataFrame, batch_id: int) -> DataFrame:
        """Return stored visits that follow a customer's late-arriving visit, skipping days before the earliest late one."""
        late_customers = customers.where(
            "first_new < struct(last.dia_visita, last.visit_seq)"
        ).select("id", "first_new")
        if (
            first_day := late_customers.agg(F.min("first_new.dia_visita")).first()[0]
        ) is None:
            return self._visits.read(before=0)
        key_filter = build_key_filter(late_customers, "id")
        recent_visits = self._visits.read(
            batch_id, lambda df: key_filter(df.where(f"dia_visita >= {first_day}"))
        )
        return stage_as_parquet(
            join_visits_to_customers(recent_visits, late_customers)
            .where(f"{_VISIT_SORT_KEY} > first_new")
            .select(*_VISIT_RECENCY_SCHEMA.names)
        )


def _compute_incremental_recency(
    new_visits: DataFrame, stale_visits: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute recency counters for new and stale visits from each customer's state before their first new visit.

    The state is the day on which each counter was last reset. It is derived from the customer's earliest stale
    visit, or from their last known visit if none are stale.
    """
    first_stale_visits = stale_visits.groupBy("id").agg(
        F.expr(f"min({_struct_expr(_LAST_VISIT_SCHEMA.names)}) AS next")
    )
    reset_day_exprs = [
        "if(next IS NULL, last.dia_visita, next.dia_visita - next.dias_ult_visita) AS dias_ult_visita_start"
    ]
    for counter, event in RESET_EVENTS.items():
        follows_event = f"if(next IS NULL, {event}, {counter} = 0)"
        reset_day_exprs.append(
            f"if({follows_event}, first_new.dia_visita, dia_visita - {counter}) AS {counter}_start"
        )
    adjacent_visits = customers.join(
        hint_shuffle_join(first_stale_visits), "id", "left"
    ).withColumn("neighbour", F.coalesce("next", "last"))

    visits = new_visits.union(stale_visits.select(*_VISIT_FACTS_SCHEMA.names))
    skewed = SkewedCustomers.find(visits)
    reset_days = adjacent_visits.select("*", "neighbour.*").selectExpr(
        "id", *reset_day_exprs
    )
    # For non-skewed customers, the join reuses the recency step's partitioning, so their visits are shuffled once.
    recency = add_recency_by_visit(
        skewed.dealt(skewed.ordinary(visits), "id"), start="NULL"
    ).join(hint_shuffle_join(reset_days), "id")
    if skewed:
        skewed_recency = add_recency_by_day(skewed.heavy(visits), skewed, start="NULL")
        recency = recency.unionByName(
            skewed.join(skewed_recency, skewed.heavy(reset_days))
        )
    counter_exprs = (
        f"coalesce({counter}, dia_visita - {counter}_start) AS {counter}"
        for counter in RECENCY_COLUMNS
    )
    return recency.selectExpr(*_VISIT_FACTS_SCHEMA.names, *counter_exprs)


def _struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"


def _fill_recency_from_day_zero(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {counter: F.coalesce(counter, "dia_visita") for counter in RECENCY_COLUMNS}
    )


class VisitEnrichmentJob(VisitJob):
    """Maintains the price paid, spend, promotion flag and recency counters of every visit."""

    def result(self) -> DataFrame:
        return _fill_recency_from_day_zero(self._visits.read()).drop(
            "incidencia_compra", "is_complete"
        )


class CustomerSegmentationJob(VisitJob):
    """Maintains ``customer_segments``: every profiled customer's unscaled features and segment.

    Exact medians come from ``value_counts``, where a recomputed visit retracts its previous values. A non-skewed
    customer's counts are updated, stored and aggregated in one task; only skewed customers are partitioned by value.
    """

    def __init__(self, spark: SparkSession, model_dir: str, output_dir: str):
        super().__init__(spark, output_dir)
        self._model = StoredModels.open(spark, model_dir).segments()
        counts_schema = make_schema(id=LONG, column_name=STRING, value=DOUBLE, n=LONG)
        self._counts = self.keyed_table(
            "value_counts",
            counts_schema,
            "id",
            "column_name",
            "value",
            merge_after=_CUSTOMER_STATE_RUNS,
        )
        segments_schema = make_schema(
            id=LONG, **dict.fromkeys(SEGMENT_FEATURES, DOUBLE), cluster=INT
        )
        self._segments = self.keyed_table("customer_segments", segments_schema, "id")

    def revise(
        self,
        updated_visits: DataFrame,
        stale_visits: DataFrame,
        customers: DataFrame,
        key_filter: KeyFilter,
        batch_id: int,
    ):
        signed_visits = updated_visits.selectExpr("*", "1L AS sign").union(
            stale_visits.selectExpr("*", "-1L AS sign")
        )
        signed_visits, previous_counts = _fill_recency_from_day_zero(
            signed_visits.where("is_complete")
        ), stage_as_parquet(self._counts.read(batch_id, key_filter))
        skewed = SkewedCustomers.find(
            signed_visits.select("id").union(previous_counts.select("id"))
        )
        non_skewed_counts = self._add_up(
            *(
                skewed.dealt(skewed.ordinary(df), "id")
                for df in (signed_visits, previous_counts)
            )
        )
        with persisted(non_skewed_counts) as counts, side_by_side(self.spark) as submit:
            statistics = statistics_from_counts(
                counts.where("n > 0").drop("change"), ordinary=True
            )
            if skewed:
                skewed_counts = stage_as_parquet(
                    self._add_up(
                        skewed.heavy(signed_visits), skewed.heavy(previous_counts)
                    )
                )
                statistics = statistics.union(
                    statistics_from_counts(skewed_counts.where("n > 0").drop("change"))
                )
                counts = counts.union(skewed_counts)
            changed_counts = counts.where("change != 0")
            submit(
                self._counts.upsert,
                changed_counts.where("n > 0"),
                batch_id,
                remove=changed_counts.where("n = 0"),
            )
            profiles = statistics.join(hint_shuffle_join(customers), "id")
            segmented = self._model.label(
                profiles.select(
                    "*", "last_complete.edad", "last_complete.ingreso_anual"
                )
            )
            feature_exprs = (f"double({name}) AS {name}" for name in SEGMENT_FEATURES)
            self._segments.upsert(
                segmented.selectExpr("id", *feature_exprs, "cluster"), batch_id
            )

    def result(self) -> DataFrame:
        return self._segments.read()

    def _add_up(
        self, signed_visits: DataFrame, previous_counts: DataFrame
    ) -> DataFrame:
        """Apply signed visits to the previous value counts, and return each new count ``n`` and its net ``change``."""
        deltas = value_counts(
            signed_visits, list(STATISTICS), by=["id"], weight="sign"
        ).where("value IS NOT NULL")
        combined = previous_counts.selectExpr("*", "0L AS change").union(
            deltas.selectExpr("*", "n AS change")
        )
        return combined.groupBy(*self._counts.keys).agg(
            F.expr("sum(n) AS n"), F.expr("sum(change) AS change")
        )
