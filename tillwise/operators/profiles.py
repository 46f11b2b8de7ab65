"""Aggregate enriched visits into one profile per customer with at least one purchase."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr, median_of_sorted
from tillwise.operators.distribution import Distribution, value_counts
from tillwise.operators.visits import IS_PURCHASE, all_not_null_expr
from tillwise.schema import BRAND_CODES, DEMOGRAPHICS

# Statistics to compute for each visit column, in output order. Each becomes the column <input>_<statistic>.
STATISTICS = {
    "total_dia": ("max", "min", "mean", "median", "sum"),
    "incidencia_compra": ("sum",),
    "compra_promo": ("sum",),
    "dias_ult_visita": ("max", "min", "median", "mean"),
    "dias_ult_compra": ("max", "median"),
    "dias_ult_promo": ("max", "median"),
    "dias_ult_compra_full": ("max", "median"),
    "precio_compra": ("max", "min", "median"),
}
MEDIAN_INPUTS = tuple(
    column for column, statistics in STATISTICS.items() if "median" in statistics
)

_MERGE_FUNCTIONS = {"max": "max", "min": "min", "sum": "sum", "count": "sum"}
_IS_BUYER = "incidencia_compra_sum > 0"
_PROMOTION_RATIO = "compra_promo_sum / incidencia_compra_sum AS ratio_promo"


@dataclass(frozen=True)
class ProfileScope:
    """Defines which visits a profile aggregates. Visits with a null demographic column are always excluded."""

    demographics: tuple[str, ...]
    purchases_only: bool

    def select(self, visits: DataFrame) -> DataFrame:
        return visits.where(self.condition)

    @property
    def condition(self) -> str:
        return all_not_null_expr(self.demographics) + (
            f" AND {IS_PURCHASE}" if self.purchases_only else ""
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The enriched visit columns required to build a profile."""
        return (
            "id",
            "dia_visita",
            "visit_seq",
            "id_marca",
            "cantidad",
            *STATISTICS,
            *self.demographics,
        )


ALL_VISITS = ProfileScope(DEMOGRAPHICS, purchases_only=False)
PURCHASES = ProfileScope((*DEMOGRAPHICS, "tamanio_ciudad"), purchases_only=True)


def profile_unskewed_customers(
    enriched_visits: DataFrame, scope: ProfileScope, visit_features: Sequence[str] = ()
) -> DataFrame:
    """Build profiles in a single aggregation that reuses the partitioning of the recency window.

    Medians and ``visit_features`` combinations come from per-customer arrays, bounded in size by the skew threshold.
    """
    filter_clause = " FILTER (WHERE in_scope)" if visit_features else ""
    aggregates = [
        *(
            f"{function}({argument}){filter_clause} AS {name}"
            for name, (function, argument) in _base_aggregate_specs().items()
        ),
        *(
            f"sort_array(collect_list({column}){filter_clause}) AS {column}_values"
            for column in MEDIAN_INPUTS
        ),
        f"max(struct(dia_visita, visit_seq, {', '.join(scope.demographics)})){filter_clause} AS last_visit",
    ]
    if visit_features:
        aggregates.append(
            f"collect_set(struct({', '.join(visit_features)})) AS situations"
        )
        flagged = enriched_visits.selectExpr("*", f"{scope.condition} AS in_scope")
        totals = (
            flagged.groupBy("id")
            .agg(*map(F.expr, aggregates))
            .selectExpr("*", "inline(situations)")
        )
    else:
        totals = (
            scope.select(enriched_visits).groupBy("id").agg(*map(F.expr, aggregates))
        )
    return _finalize_profiles(
        totals, scope, median_of_sorted("{0}_values"), visit_features
    )


def profile_skewed_customers(
    enriched_visits: DataFrame, scope: ProfileScope, visit_features: Sequence[str] = ()
) -> DataFrame:
    """Build profiles from daily aggregates and value counts, both combined map-side before the shuffle."""
    visits = scope.select(enriched_visits)
    agg_specs = _base_aggregate_specs()
    daily_stats = visits.groupBy("id", "dia_visita").agg(
        *(
            F.expr(f"{function}({argument}) AS {name}")
            for name, (function, argument) in agg_specs.items()
        ),
        *(
            F.expr(f"max_by({column}, visit_seq) AS {column}")
            for column in scope.demographics
        ),
    )
    totals = daily_stats.groupBy("id").agg(
        *(
            F.expr(f"{_MERGE_FUNCTIONS[function]}({name}) AS {name}")
            for name, (function, _) in agg_specs.items()
        ),
        F.expr(
            f"max(struct(dia_visita, {', '.join(scope.demographics)})) AS last_visit"
        ),
    )
    median_specs = dict.fromkeys(MEDIAN_INPUTS, ["median"])
    totals = totals.join(
        _aggregate_value_counts(
            value_counts(visits, MEDIAN_INPUTS, by=["id"]), median_specs
        ),
        "id",
    )
    if visit_features:
        totals = totals.join(
            enriched_visits.select("id", *visit_features).distinct(), "id"
        )
    return _finalize_profiles(totals, scope, "{0}_median", visit_features)


def statistics_from_counts(counts: DataFrame, ordinary: bool = False) -> DataFrame:
    """Compute each buyer's ``STATISTICS`` and promotion ratio from ``(id, column_name, value, n)`` rows.

    Set ``ordinary`` when the data is unskewed, i.e. each customer's rows are known to fit in a single task.
    """
    return (
        _aggregate_value_counts(counts, STATISTICS, ordinary)
        .where(_IS_BUYER)
        .selectExpr("*", _PROMOTION_RATIO)
    )


def _aggregate_value_counts(
    counts: DataFrame,
    stats_by_column: Mapping[str, Sequence[str]],
    ordinary: bool = False,
) -> DataFrame:
    stat_exprs = {
        "max": "max_value",
        "min": "min_value",
        "mean": "mean",
        "median": "median",
        "sum": "mean * n",
    }
    aggregates = []
    for column, statistics in stats_by_column.items():
        for statistic in statistics:
            value_expr = (
                f"max(if(column_name = '{column}', {stat_exprs[statistic]}, NULL))"
            )
            default = 0 if statistic == "sum" else "NULL"
            aggregates.append(
                f"coalesce({value_expr}, {default}) AS {column}_{statistic}"
            )
    summary = Distribution(
        counts, ["id", "column_name"], small_groups=ordinary
    ).summary({"median": 0.5})
    return summary.groupBy("id").agg(*map(F.expr, aggregates))


def _base_aggregate_specs() -> dict[str, tuple[str, str]]:
    """Return ``{alias: (function, argument)}`` for every profile aggregate except medians and demographics."""
    specs = {"n_visits": ("count", "*")}
    for brand in BRAND_CODES:
        specs[f"visits_{brand}"] = ("count", f"if(id_marca = {brand}, 1, NULL)")
        specs[f"units_{brand}"] = (
            "sum",
            f"if({IS_PURCHASE} AND id_marca = {brand}, cantidad, NULL)",
        )
    for column, statistics in STATISTICS.items():
        required = (*statistics, "sum", "count") if "mean" in statistics else statistics
        specs |= {
            f"{column}_{function}": (function, column)
            for function in required
            if function in _MERGE_FUNCTIONS
        }
    return specs


def _finalize_profiles(
    totals: DataFrame,
    scope: ProfileScope,
    median_template: str,
    visit_features: Sequence[str],
) -> DataFrame:
    """Derive profile columns from aggregates. ``median_template`` is the median SQL, with {0} for the input column."""
    templates = {
        "max": "{0}_max",
        "min": "{0}_min",
        "sum": "coalesce({0}_sum, 0)",
        "mean": "try_divide({0}_sum, {0}_count)",
        "median": median_template,
    }
    # Both arrays are indexed by brand code, so taking the first maximum breaks ties by the lowest code.
    units, visits = (
        array_expr(f"{metric}_{brand}" for brand in BRAND_CODES)
        for metric in ("units", "visits")
    )
    top_brand_by_units = "int(array_position(units, array_max(units))) - 1"
    top_brand_by_visits = "int(array_position(visits, array_max(visits))) - 1"
    is_tied = "size(array_remove(visits, array_max(visits))) < size(visits) - 1"
    buyers = totals.where(_IS_BUYER).selectExpr(
        "*", f"{units} AS units", f"{visits} AS visits"
    )
    return buyers.selectExpr(
        "id",
        *(f"last_visit.{column}" for column in scope.demographics),
        *(
            f"{templates[statistic].format(column)} AS {column}_{statistic}"
            for column, statistics in STATISTICS.items()
            for statistic in statistics
        ),
        f"if({is_tied}, {top_brand_by_units}, {top_brand_by_visits}) AS id_marca_mode",
        f"{top_brand_by_units} AS id_marca_max_count",
        _PROMOTION_RATIO,
        "n_visits",
        *visit_features,
    )


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles ignoring ``id`` and count their customers. Doubles are compared to 11 significant digits."""
    without_id = profiles.drop("id")
    double_columns = [
        name for name, data_type in without_id.dtypes if data_type == "double"
    ]
    exact_keys = [name for name in without_id.columns if name not in double_columns]
    rounded_keys = [
        f"format_string('%.10e', {name} + 0D) AS {name}_digits"
        for name in double_columns
    ]
    return (
        without_id.groupBy(*exact_keys, *map(F.expr, rounded_keys))
        .agg(
            *(F.expr(f"min({name}) AS {name}") for name in double_columns),
            F.expr("count(*) AS n_customers"),
        )
        .selectExpr(*without_id.columns, "n_customers")
    )
