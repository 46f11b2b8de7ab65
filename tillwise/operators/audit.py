"""Per-customer data quality checks for the assumptions that profiling makes about visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.heavy_cards import SkewedCustomers
from tillwise.operators.history import VisitHistory
from tillwise.operators.visits import IS_PURCHASE, all_not_null_expr
from tillwise.schema import DEMOGRAPHICS


def audit_customers(history: VisitHistory) -> DataFrame:
    """Count each customer's visits, purchases, incomplete records, demographic versions and out-of-order visits."""
    visits = history.visits
    skewed_customers = history.cards
    flagged = _flag_late_by_visit(skewed_customers.ordinary(visits))
    if skewed_customers:
        flagged = flagged.union(
            _flag_late_by_day(skewed_customers.heavy(visits), skewed_customers)
        )
    demographic_versions = flagged.groupBy("id", *DEMOGRAPHICS).agg(
        F.expr("count(*) AS visits"),
        F.expr(f"count_if({IS_PURCHASE}) AS purchases"),
        F.expr("count_if(filed_late) AS late"),
    )
    is_complete = all_not_null_expr(DEMOGRAPHICS)
    return demographic_versions.groupBy("id").agg(
        F.expr("sum(visits) AS n_visits"),
        F.expr("sum(purchases) AS n_purchases"),
        F.expr(f"sum(if({is_complete}, 0L, visits)) AS n_incomplete"),
        F.expr(f"count_if({is_complete}) AS n_versions"),
        F.expr("sum(late) AS n_out_of_order"),
        F.expr(f"bool_or({is_complete} AND purchases > 0) AS has_profile"),
    )


def _flag_late_by_visit(visits: DataFrame) -> DataFrame:
    running_max_day = "max(dia_visita) OVER (PARTITION BY id ORDER BY visit_seq ROWS UNBOUNDED PRECEDING)"
    return visits.selectExpr("*", f"dia_visita < {running_max_day} AS filed_late")


def _flag_late_by_day(visits: DataFrame, skewed: SkewedCustomers) -> DataFrame:
    """Flag visits recorded after a visit from a later day, using a window over one row per customer and day."""
    later_days_window = "PARTITION BY id ORDER BY dia_visita DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    days = (
        visits.groupBy("id", "dia_visita")
        .agg(F.expr("min(visit_seq) AS first_visit"))
        .selectExpr(
            "id",
            "dia_visita",
            f"min(first_visit) OVER ({later_days_window}) AS later_day_opened",
        )
    )
    return skewed.join_days(visits, days).selectExpr(
        *visits.columns, "visit_seq > later_day_opened AS filed_late"
    )
