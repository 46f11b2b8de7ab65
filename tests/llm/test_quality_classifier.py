import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    collect_by_id,
    make_documents,
    generate_prose,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.quality_classifier import (
    ClassifierSettings,
    fit_classifier,
    score_documents,
)
from tillwise.llm.weak_labels import fit_label_model
from tillwise.sources.small_tables import create_small_table


def test_label_model_recovers_true_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(3)
    accuracies = {"a": 0.97, "b": 0.85, "c": 0.6, "d": 0.6, "e": 0.55}
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < list(accuracies.values())
    has_vote = rng.random((len(true_labels), 5)) < 0.7
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    votes_df = create_small_table(
        spark,
        np.column_stack([votes, true_labels]).tolist(),
        "a int, b int, c int, d int, e int, truth int",
    )

    model = fit_label_model(votes_df, list(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    n_correct = votes_df.where(
        (model.posterior() > 0.5) == (F.col("truth") > 0)
    ).count()
    assert n_correct > 1.05 * ((votes.sum(axis=1) >= 0) == (true_labels > 0)).sum()


def test_query_predictions_match_held_out_labels(spark, medium_dir):
    actual = collect_by_id(queries.quality_classifier(spark, medium_dir))
    labels = read_parquet_rows(medium_dir, "labels")
    for quality, min_recall in ((1, 0.99), (0, 0.93)):
        is_correct = [
            actual[row["doc_id"]]["kept"] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_classifier_fitted_on_sample_generalizes_to_unseen_texts(spark):
    def make_corpus(seeds: range) -> list[str]:
        # Synthetic low-quality text: all caps with exclamation marks, or symbols between words.
        corruptions = {
            0: lambda text: text.upper().replace(" ", "!! "),
            1: lambda text: text.replace(" ", "### "),
        }
        return [
            corruptions.get(seed % 10, str)(generate_prose(seed, 90)) for seed in seeds
        ]

    classifier = fit_classifier(
        make_documents(spark, make_corpus(range(600))),
        ClassifierSettings(max_training_texts=200),
    )
    unseen_df = make_documents(
        spark, [*make_corpus(range(1000, 1100)), None, " ", generate_prose(1, 150_000)]
    )
    scores = collect_by_id(
        unseen_df.select("doc_id", classifier.score(F.col("text")).alias("score"))
    )
    assert all(
        (scores[doc_id]["score"] >= 0.5) == (doc_id % 10 > 1) for doc_id in range(100)
    )
    assert scores[100]["score"] == scores[101]["score"] == 0
    assert scores[102]["score"] >= 0.5


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_prose(seed, 1 + seed) for seed in range(150)]
    assert all(
        row["kept"]
        for row in collect_by_id(score_documents(make_documents(spark, texts))).values()
    )
