"""Tests for splits, tree scoring, boosting and model storage on small synthetic datasets."""

import numpy as np

from tests import brute_force
from tests.datasets import create_dataframe, make_visit
from tests.helpers import collect_sorted_tuples
from tillwise.functions.trees import Node, TreeScorer
from tillwise.models.prices import PriceFeature, PriceModel, PriceModels
from tillwise.operators.history import VisitHistory
from tillwise.operators.importance import rank_features
from tillwise.operators.modelling import ModellingData
from tillwise.operators.pricing import compare_models
from tillwise.sources.small_tables import create_small_table

AGE = PriceFeature("edad", "impute", 50.0)


def make_age_split_model(young_price, old_price):
    return PriceModel(
        [AGE],
        [
            [
                Node("edad", 40.0, 1, 2),
                Node(leaf_value=young_price),
                Node(leaf_value=old_price),
            ]
        ],
    )


def random_tree(rng, features, num_splits):
    nodes = [Node(leaf_value=rng.normal())]
    for _ in range(num_splits):
        leaf_index = rng.choice(
            [index for index, node in enumerate(nodes) if node.feature is None]
        )
        nodes[leaf_index] = Node(
            rng.choice(features), float(rng.integers(-4, 5)), len(nodes) + 1, len(nodes)
        )
        nodes += [Node(leaf_value=rng.normal()), Node(leaf_value=rng.normal())]
    return nodes


def test_scorer_matches_brute_force_traversal_for_any_tree_shape():
    rng = np.random.default_rng(8)
    features = ["a", "b", "c", "unused"]
    trees = [
        random_tree(rng, features[:3], num_splits)
        for num_splits in [0, 1, 31, 32, 100] * 20
    ]
    rows = rng.choice([*np.arange(-5, 5, 0.5), np.inf, -np.inf], size=(1100, 4))
    expected = [
        brute_force.sum_leaf_values(trees, dict(zip(features, row))) for row in rows
    ]
    np.testing.assert_allclose(
        TreeScorer(trees, features).score(rows), expected, rtol=0, atol=1e-12
    )


def test_imputes_missing_values_and_predicts_null_for_segments_without_model(spark):
    rows = [(1, 0, 40.0), (2, 0, None), (3, 0, np.nan), (4, 7, 20.0), (5, None, 20.0)]
    features_df = create_small_table(
        spark, rows, "id int, cluster int, edad double"
    ).selectExpr("*", "1 AS id_marca")
    predictions_df = features_df.select(
        "id", PriceModels({0: make_age_split_model(1.0, 2.0)}).price().alias("price")
    )
    assert [price for _, price in collect_sorted_tuples(predictions_df)] == [
        1.0,
        2.0,
        2.0,
        None,
        None,
    ]


def test_saving_version_preserves_other_segments_and_versions(spark, tmp_path):
    v1_models = PriceModels(
        {0: make_age_split_model(1.0, 2.0), 1: make_age_split_model(3.0, 4.0)}
    )
    v2_model = make_age_split_model(5.0, 1 / 3)._replace(
        features=[AGE._replace(fill_value=20.0)]
    )
    v1_models.save(spark, str(tmp_path))
    PriceModels({1: v2_model}).save(spark, str(tmp_path), version=2)
    assert PriceModels.load(spark, str(tmp_path)).by_segment == {
        0: make_age_split_model(1.0, 2.0),
        1: v2_model,
    }
    assert PriceModels.load(spark, str(tmp_path), version=1) == v1_models


def test_challenger_wins_only_if_strictly_better_or_no_champion_exists(spark):
    history = VisitHistory(
        create_dataframe(
            spark,
            [
                make_visit(customer_id, customer_id, day=1, brand=1, units=1)
                for customer_id in range(5)
            ],
        )
    )
    customers_df = spark.range(5).selectExpr("id", "int(id) AS cluster", "30D AS edad")
    good_model = make_age_split_model(1.1, 0.0)
    poor_model = make_age_split_model(2.0, 0.0)
    champion = {0: poor_model, 1: good_model, 2: good_model, 4: good_model}
    challenger = {0: good_model, 1: good_model, 2: poor_model, 3: poor_model}
    comparison_df = compare_models(
        ModellingData.of(history, customers_df),
        PriceModels(champion),
        PriceModels(challenger),
    )
    assert collect_sorted_tuples(comparison_df, "cluster", "challenger_wins") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_feature_reaching_cumulative_importance_threshold_is_not_selected(spark):
    rows = zip([0] * 6, "abcdef", [50, 30, 5, 5, 5, 5])
    ranked_df = rank_features(
        create_small_table(
            spark,
            [*rows, (1, "g", 0)],
            "cluster int, feature string, importance bigint",
        )
    )
    assert collect_sorted_tuples(ranked_df.where("selected"), "feature") == [
        ("a",),
        ("b",),
    ]


def strata(spark):
    brand_expr = (
        "CASE WHEN id < 50000 THEN 0 WHEN id < 50007 THEN 1 ELSE 2 END AS id_marca"
    )
    return spark.range(50_009).selectExpr(
        "id AS visit_seq", "int(id = 50008) AS cluster", brand_expr
    )
