"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.datasets import create_dataframe, make_visit
from tests.helpers import collect_sorted_tuples
from tillwise.models.releases import StoredModels
from tillwise.operators.heavy_cards import SkewedCustomers
from tillwise.operators.history import VisitHistory
from tillwise.operators.modelling import ModellingData
from tillwise.operators.pricing import aggregate_examples, predict_visit_prices
from tillwise.operators.running import running_totals
from tillwise.queries.folder import load_visit_history, load_raw_visits
from tillwise.settings import SKEW_THRESHOLD_VISITS, MAX_SINGLE_SORT_ROWS, ROWS_PER_TASK
from tillwise.sources.scratch import stage_as_parquet
from tillwise.sources.small_tables import broadcast_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def fixed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(MAX_SINGLE_SORT_ROWS.key, "1000")
    return session


@pytest.fixture(scope="module")
def many_visits(spark):
    """Return 8,000 visits (16 tasks of 500), 10% from one skewed customer, in a session with two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK.key, "500")
    session.conf.set(SKEW_THRESHOLD_VISITS.key, "100")
    template_df = create_dataframe(
        session, [make_visit(0, card=0, day=1, brand=1, units=1)]
    )
    visits_df = template_df.withColumn(
        "visit_seq", F.expr("explode(sequence(1L, 8000L))")
    )
    return stage_as_parquet(
        visits_df.withColumn(
            "id", F.expr("if(visit_seq % 10 = 0, 0L, visit_seq % 1000)")
        )
    )


def get_partition_sizes(df):
    return (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_prediction_plan_has_one_python_udf_and_no_broadcast(spark, small_dir, plan_of):
    operators = get_plan_operators(
        plan_of(
            predict_visit_prices(
                load_visit_history(spark, small_dir),
                *StoredModels.open(spark, small_dir).load()
            )
        )
    )
    assert [name for name in operators if "Python" in name] == ["ArrowEvalPython"]
    assert not [
        name for name in operators if "Broadcast" in name or "Cartesian" in name
    ]
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 3)


def test_prediction_with_skewed_customer_scans_visits_only_twice(
    scaled_out, spark, small_dir, plan_of
):
    history = VisitHistory(
        load_raw_visits(spark, small_dir),
        load_visit_history(scaled_out, small_dir).cards,
    )
    plan = plan_of(
        predict_visit_prices(history, *StoredModels.open(spark, small_dir).load())
    )
    assert history.cards and plan.count("visits.parquet") == 2
    # Three baseline shuffles, plus two shuffles of aggregates for each of the skewed customer's counts, medians and contexts.
    assert get_plan_operators(plan).count("Exchange") <= 3 + 3 * 2


def test_enriched_visits_and_profiles_share_one_scan_and_shuffle(
    scaled_out, spark, small_dir, plan_of
):
    for skewed_customers in (
        SkewedCustomers(),
        load_visit_history(scaled_out, small_dir).cards,
    ):
        history = VisitHistory(load_raw_visits(spark, small_dir), skewed_customers)
        with history.enriched_once() as enriched_df:
            assert "InMemoryTableScan" in get_plan_operators(plan_of(enriched_df))
            plan_parts = plan_of(history.profiles()).partition("InMemoryTableScan")
        assert plan_parts[1] and "Exchange" not in plan_parts[0]


def test_lookup_table_is_broadcast_only_within_row_limit(scaled_out, plan_of):
    small_plan, large_plan = (
        plan_of(scaled_out.range(9).join(broadcast_if_small(scaled_out.range(n)), "id"))
        for n in (4, 5)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_customer_with_all_visits_on_one_day_does_not_skew_partitions(fixed_partitions):
    template_df = create_dataframe(
        fixed_partitions, [make_visit(0, card=7, day=1, brand=1, units=1)]
    )
    visits_df = template_df.withColumn(
        "visit_seq", F.expr("explode(sequence(1, 8000))")
    ).repartition(8)
    history = VisitHistory(visits_df, SkewedCustomers((7,)))
    assert largest_partition_share(history.enriched()) < 0.3
    assert (
        largest_partition_share(
            history.cards.join(history.visits, fixed_partitions.range(9))
        )
        < 0.3
    )


def test_running_totals_of_one_large_group_do_not_skew_partitions(fixed_partitions):
    totals_df = running_totals(
        fixed_partitions.range(8000).selectExpr("1 AS key", "id", "1 AS n"),
        ["key"],
        ["id"],
        ["n"],
    )
    assert (
        largest_partition_share(
            totals_df.where("n_running = id + 1 AND n_total = 8000")
        )
        < 0.45
    )


def test_modelling_table_partitions_scale_with_visit_count(many_visits):
    history = VisitHistory(many_visits)
    customers_df = many_visits.sparkSession.range(1000).selectExpr("id", "0 AS cluster")
    contexts_df = stage_as_parquet(
        customers_df.selectExpr("*", "1 AS ultima_marca_comprada")
    )
    for df in (
        history.enriched(),
        ModellingData.of(history, customers_df).table(),
        history.cards.join(
            history.visits, contexts_df, also_on=["ultima_marca_comprada"]
        ),
    ):
        sizes = get_partition_sizes(df)
        assert sizes.sum() == 8000 and sizes.max() < 1000


def test_aggregate_examples_partitions_scale_with_visit_count(many_visits):
    visits_df = many_visits.withColumn(
        "ultima_cantidad_comprada", F.expr("int(visit_seq div 1000)")
    )
    customers_df = many_visits.sparkSession.range(1000).selectExpr("id", "0 AS cluster")
    examples_df = aggregate_examples(
        ModellingData.of(VisitHistory(visits_df), customers_df),
        ["ultima_cantidad_comprada"],
    )
    assert get_partition_sizes(examples_df).max() < 1000
    group_keys = ["id", "ultima_cantidad_comprada"]
    assert collect_sorted_tuples(
        examples_df, *group_keys, "n"
    ) == collect_sorted_tuples(visits_df.groupBy(*group_keys).count())
