"""Recency counters over each customer's visits, ordered by day and then by ``visit_seq``.

``dias_ult_visita`` is the gap in days since the previous visit. Each other counter resets to 0 on the visit after its
event and otherwise increases by the gap. Summing the gaps gives the visit's day minus the day of the latest reset,
which defaults to ``start`` before the first reset. Both public functions compute the same values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.heavy_cards import SkewedCustomers

RESET_EVENTS = {
    "dias_ult_compra": "incidencia_compra = 1",
    "dias_ult_promo": "compra_promo = 1",
    "dias_ult_compra_full": "incidencia_compra = 1 AND compra_promo = 0",
}
RECENCY_COLUMNS = ("dias_ult_visita", *RESET_EVENTS)

_VISIT_WINDOW = "PARTITION BY id ORDER BY dia_visita, visit_seq"
_DAY_WINDOW = "PARTITION BY id ORDER BY dia_visita"


def add_recency_by_visit(visits: DataFrame, start: str = "0") -> DataFrame:
    """Add the recency counters with one shuffle and one sort. Each customer's visits are processed in a single task."""
    gap_expr = f"dia_visita - lag(dia_visita, 1, {start}) OVER ({_VISIT_WINDOW}) AS dias_ult_visita"
    reset_exprs, counter_exprs = [], []
    for name, event in RESET_EVENTS.items():
        reset_exprs.append(
            f"if(lag({event}) OVER ({_VISIT_WINDOW}), dia_visita, NULL) AS {name}_reset"
        )
        latest_reset = (
            f"max({name}_reset) OVER ({_VISIT_WINDOW} ROWS UNBOUNDED PRECEDING)"
        )
        counter_exprs.append(
            f"dia_visita - coalesce({latest_reset}, {start}) AS {name}"
        )
    return visits.selectExpr("*", gap_expr, *reset_exprs).selectExpr(
        *visits.columns, "dias_ult_visita", *counter_exprs
    )


def add_recency_by_day(
    visits: DataFrame, skewed_customers: SkewedCustomers, start: str = "0"
) -> DataFrame:
    """Add the recency counters to skewed customers' visits without sorting or repartitioning them by customer.

    Within a day, a counter keeps its start-of-day value up to and including the first event, and is 0 afterwards.
    One pre-aggregated row per customer and day is therefore enough, so the date range bounds the rows per customer.
    """
    counter_exprs = [
        f"if(visit_seq > {name}_first_event, 0, {name}_opening) AS {name}"
        for name in RESET_EVENTS
    ]
    return skewed_customers.join_days(
        visits, _start_of_day_state(visits, start)
    ).selectExpr(
        *visits.columns,
        "if(visit_seq = first_visit, gap, 0) AS dias_ult_visita",
        *counter_exprs,
    )


def _start_of_day_state(visits: DataFrame, start: str) -> DataFrame:
    """Return the first visit, its gap, and each counter's start-of-day value and first event per customer and day."""
    aggregates = ["min(visit_seq) AS first_visit", "max(visit_seq) AS last_visit"]
    lag_exprs = [
        f"dia_visita - lag(dia_visita, 1, {start}) OVER ({_DAY_WINDOW}) AS gap"
    ]
    state_exprs = []
    for name, event in RESET_EVENTS.items():
        aggregates += [
            f"min(if({event}, visit_seq, NULL)) AS {name}_first_event",
            f"max(if({event}, visit_seq, NULL)) AS {name}_last_event",
        ]
        lag_exprs.append(
            f"lag({name}_last_event = last_visit) OVER ({_DAY_WINDOW}) AS {name}_reset_overnight"
        )
        reset_day = f"if({name}_reset_overnight OR {name}_first_event < last_visit, dia_visita, NULL)"
        previous_reset = f"max({reset_day}) OVER ({_DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        state_exprs += [
            f"if({name}_reset_overnight, 0, dia_visita - coalesce({previous_reset}, {start})) AS {name}_opening",
            f"{name}_first_event",
        ]
    daily_stats = visits.groupBy("id", "dia_visita").agg(*map(F.expr, aggregates))
    return daily_stats.selectExpr("*", *lag_exprs).selectExpr(
        "id", "dia_visita", "first_visit", "gap", *state_exprs
    )
