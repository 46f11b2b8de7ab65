"""Tests for recency counters and profiles on both the default and skewed-customer code paths."""

import numpy as np
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.datasets import create_dataframe, make_visit
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tillwise.operators import heavy_cards
from tillwise.operators.audit import audit_customers
from tillwise.operators.heavy_cards import SkewedCustomers
from tillwise.operators.history import VisitHistory
from tillwise.operators.profiles import ALL_VISITS, PURCHASES, distinct_profiles
from tillwise.operators.recency import RECENCY_COLUMNS
from tillwise.operators.visits import flag_invalid_visits
from tillwise.settings import SKEW_THRESHOLD_VISITS
from tillwise.sources.small_tables import create_small_table

# Each entry pairs an input (visit_seq, card, day, brand, units, promoted brand) with its hand-computed output:
# price paid, spend, promotion flag and the four recency counters.
WORKED_EXAMPLE = [
    ((1, 1, 3, 0, 0, 1), (0, 0, 0, 3, 3, 3, 3)),
    ((2, 1, 5, 2, 2, 0), (1.5, 3, 0, 2, 5, 5, 5)),
    ((3, 1, 9, 0, 0, 0), (0, 0, 0, 4, 0, 9, 0)),
    ((4, 1, 14, 5, 1, 1), (3, 3, 1, 5, 5, 14, 5)),
    ((5, 1, 20, 0, 0, 0), (0, 0, 0, 6, 0, 0, 11)),
    ((6, 1, 27, 2, 1, 0), (1.5, 1.5, 0, 7, 7, 7, 18)),
    ((7, 2, 4, 0, 0, 0), (0, 0, 0, 4, 4, 4, 4)),
    ((8, 2, 10, 0, 0, 0), (0, 0, 0, 6, 10, 10, 10)),
    ((9, 3, 1, 1, 1, 0), (1, 1, 0, 1, 1, 1, 1)),
    ((10, 3, 2, 1, 1, 0), (1, 1, 0, 1, 0, 2, 0)),
    ((11, 3, 2, 3, 1, 0), (2, 2, 0, 0, 0, 2, 0)),
    ((12, 3, 6, 3, 1, 0), (2, 2, 0, 4, 0, 6, 0)),
    ((13, 3, 8, 4, 5, 4), (2.5, 12.5, 1, 2, 0, 8, 0)),
    ((14, 4, 7, 5, 2, 0), (3, 6, 0, 7, 7, 7, 7)),
    ((15, 4, 11, 2, 2, 0), (1.5, 3, 0, 4, 0, 11, 0)),
]
ORDINARY = SkewedCustomers()
HEAVY = SkewedCustomers((1, 2, 3, 4))


@pytest.fixture(scope="module", params=[ORDINARY, HEAVY], ids=["ordinary", "heavy"])
def history(request, spark):
    return VisitHistory(
        create_dataframe(
            spark, [make_visit(*inputs) for inputs, _ in reversed(WORKED_EXAMPLE)]
        ),
        request.param,
    )


def test_enriched_visits_match_worked_example(history):
    columns = [
        "visit_seq",
        "precio_compra",
        "total_dia",
        "compra_promo",
        *RECENCY_COLUMNS,
    ]
    assert collect_sorted_tuples(history.enriched(), *columns) == [
        (inputs[0], *expected) for inputs, expected in WORKED_EXAMPLE
    ]


@pytest.mark.parametrize(
    ("scope", "first_customer"),
    [
        (ALL_VISITS, (1, 7.5, 0, 0.75, 4, 0, 2, 1 / 3)),
        (PURCHASES, (1, 7.5, 1.5, 3, 5, 2, 2, 1 / 3)),
    ],
)
def test_profiles_exclude_non_buyers_and_break_brand_ties(
    history, scope, first_customer
):
    spend_columns = ["total_dia_sum", "total_dia_min", "total_dia_median"]
    columns = [
        "id",
        *spend_columns,
        "dias_ult_compra_median",
        "id_marca_mode",
        "id_marca_max_count",
        "ratio_promo",
    ]
    tied_modes = (3, 18.5, 1, 2, 0, 4, 4, 0.2)
    tied_units = (4, 9, 3, 4.5, 3.5, 2, 2, 0)
    assert collect_sorted_tuples(history.profiles(scope), *columns) == [
        first_customer,
        tied_modes,
        tied_units,
    ]


def test_medians_match_worked_example(history):
    assert collect_sorted_tuples(
        history.medians(), "id", "n_visits", "total_dia_median"
    ) == [(1, 6, 0.75), (3, 5, 2), (4, 2, 4.5)]


def test_high_cardinality_medians_are_exact_on_default_and_skewed_paths(spark):
    prices = np.random.default_rng(3).lognormal(size=6000)
    visits_df = create_dataframe(
        spark,
        [
            make_visit(seq, 1, seq % 700, 1, 1, precio_marca_1=price)
            for seq, price in enumerate(prices)
        ],
    )
    for skewed_customers in (ORDINARY, HEAVY):
        (actual,) = collect_sorted_tuples(
            VisitHistory(visits_df, skewed_customers).medians(), "precio_compra_median"
        )
        assert actual == pytest.approx((np.median(prices),), rel=1e-14)


random_visits = st.tuples(
    *(st.integers(*bounds) for bounds in [(1, 4), (-2, 12), (0, 2), (0, 1), (0, 1)])
)


@settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(random_visits, min_size=100, max_size=150))
def test_recency_counters_match_brute_force_on_default_and_skewed_paths(
    spark, visit_values
):
    rows = [
        make_visit(visit_seq, *values) for visit_seq, values in enumerate(visit_values)
    ]
    enriched_df = VisitHistory(
        create_dataframe(spark, rows), SkewedCustomers((1, 2))
    ).enriched()
    counters = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(enriched_df, "visit_seq", *RECENCY_COLUMNS)
    }
    assert counters == brute_force.compute_recency_counters(rows)


def test_demographics_come_from_latest_complete_visit(spark):
    rows = [
        make_visit(1, card=1, day=9, edad=30),
        make_visit(2, card=1, day=9, edad=31),
        make_visit(3, card=1, day=2, brand=1, units=1, edad=99),
        make_visit(4, card=1, day=50, brand=3, units=9, edad=None),
    ]
    default_history, skewed_history = (
        VisitHistory(create_dataframe(spark, rows), skewed_customers)
        for skewed_customers in (ORDINARY, HEAVY)
    )
    assert collect_sorted_tuples(
        default_history.profiles(), "edad", "id_marca_max_count", "dias_ult_visita_max"
    ) == [(31, 1, 7)]
    assert_same_rows(skewed_history.profiles(), default_history.profiles())
    assert (
        collect_sorted_tuples(audit_customers(default_history))
        == collect_sorted_tuples(audit_customers(skewed_history))
        == [(1, 4, 2, 1, 3, 1, True)]
    )


def test_validation_reports_first_failing_column(spark):
    rows = [
        make_visit(1, card=None, day=None),
        make_visit(2, card=1, day=1, incidencia_compra=2, id_marca=99),
        make_visit(3, card=1, day=1, id_marca=None),
        make_visit(4, card=1, day=1, units=-1),
        make_visit(5, card=1, day=1, incidencia_compra=1, edad=None),
    ]
    failed_columns = [
        column
        for _, column in collect_sorted_tuples(
            flag_invalid_visits(create_dataframe(spark, rows)),
            "visit_seq",
            "failed_column",
        )
    ]
    assert failed_columns == ["id", "incidencia_compra", "id_marca", "cantidad", None]


def test_only_customers_above_threshold_are_skewed(scaled_out):
    customer_ids = [5] * 61 + [6] * 60 + [None] * 100
    assert SkewedCustomers.find(
        create_small_table(scaled_out, zip(customer_ids), "id bigint")
    ).ids == (5,)


def test_bucket_count_scales_with_customer_visits_not_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_VISITS.key, "100")
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    skewed_customers = SkewedCustomers.find(
        create_small_table(session, zip([5] * 200 + [6] * 1000), "id bigint").coalesce(
            1
        )
    )
    assert (skewed_customers.ids, skewed_customers.lanes) == ((5, 6), (64, 320))


def test_skewed_customers_use_lookup_table_above_list_limit(
    spark, scaled_out, monkeypatch
):
    monkeypatch.setattr(heavy_cards, "MAX_LISTED_CARDS", 1)
    rows = [
        make_visit(seq, card=seq // 70, day=seq % 9, brand=seq % 3, units=1)
        for seq in range(150)
    ]
    history = VisitHistory(create_dataframe(scaled_out, rows))
    assert collect_sorted_tuples(history.cards.table, "id") == [(0,), (1,)]
    assert_same_rows(
        history.profiles(), VisitHistory(create_dataframe(spark, rows)).profiles()
    )
    assert history.cards.join(history.visits, scaled_out.range(3)).count() == 150


def test_profile_deduplication_ignores_floating_point_error(spark):
    rows = [
        (1, 0.1 + 0.2),
        (2, 0.3),
        (3, 0.300001),
        (4, None),
        (5, None),
        (6, 0.0),
        (7, -0.0),
    ]
    distinct_df = distinct_profiles(
        create_small_table(spark, rows, "id bigint, spend double")
    )
    assert collect_sorted_tuples(distinct_df) == [
        (None, 2),
        (0, 2),
        (0.3, 2),
        (0.300001, 1),
    ]
