"""Score document quality without labelled data.

Heuristic labellers vote on every distinct text, ``weak_labels`` turns their votes into the probability that a text
is high quality, and those soft labels train a logistic regression on hashed features. The model also scores texts on
which all labellers abstain, and it can be applied to other corpora without running the labellers.

Each task trains on one shard of the examples with stochastic gradient descent, and Spark averages the weights.
MLlib is not used because it would scale every feature to unit variance and so overfit to rare words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import lengths_to_bounds, parent_indices
from tillwise.llm.prose_signals import (
    LABELLERS,
    SIGNALS,
    Labeller,
    text_signals,
    extract_word_features,
)
from tillwise.llm.text import TokenizedBatch, map_slices, iter_slices, text_or_empty
from tillwise.llm.weak_labels import LabelModel, fit_label_model
from tillwise.sources.scratch import stage_as_parquet
from tillwise.sources.small_tables import collect_as_arrow

# Feature counts are divided by the word count plus this, so that a few words cannot outweigh the intercept.
_DAMPING_WORDS = 5
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EXAMPLES_PER_TASK, _EXAMPLES_PER_STEP = 1500, 32


@dataclass(frozen=True)
class ClassifierSettings:
    """Classifier settings. ``max_training_texts`` caps the hash-based sample; the label model uses all texts."""

    labellers: Sequence[Labeller] = LABELLERS
    max_training_texts: int = 20_000
    feature_bits: int = 16
    steps: int = 2000
    learning_rate: float = 8.0
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression whose intercept is the label model's prior, so very short texts score near that prior."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        weights = self.weights
        intercept = self.label_model.prior_log_odds

        def score_batch(texts: pa.Array) -> pa.Array:
            words = TokenizedBatch(texts)
            word_weights = sum(
                weights[buckets] for buckets in _hashed_features(words, len(weights))
            )
            logits = (
                np.bincount(words.text_of, word_weights, len(texts))
                / (words.counts + _DAMPING_WORDS)
                + intercept
            )
            return pa.array(np.where(words.counts > 0, 1 / (1 + np.exp(-logits)), 0.0))

        return map_slices(text, lambda: score_batch, "double")


def score_documents(
    docs: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    """Fit a classifier to ``docs`` and return ``doc_id``, ``quality_score`` and ``kept`` for each row.

    Null and empty texts score 0, and ``min_score`` is inclusive. Duplicate texts count once in training and get
    equal scores. Duplicate rows and rows with a null id each get a result. Other columns are ignored.
    """
    score = fit_classifier(docs, settings).score(text_or_empty("text"))
    scored = docs.select("doc_id", score.alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") >= settings.min_score)


def filter_documents(
    docs: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as ``kept``, with all their columns."""
    return docs.where(
        fit_classifier(docs, settings).score(text_or_empty("text"))
        >= settings.min_score
    )


def fit_classifier(
    docs: DataFrame, settings: ClassifierSettings = ClassifierSettings()
) -> QualityClassifier:
    """Fit the label model and the classifier to the ``text`` column. Empty input yields all-zero weights."""
    labeller_names = [labeller.name for labeller in settings.labellers]
    n_features = 1 << settings.feature_bits
    texts = docs.select(text_or_empty("text").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    signals = map_slices(
        F.col("text"),
        lambda: text_signals,
        ", ".join(f"{name} double" for name in SIGNALS),
    )
    signals_df = texts.select("text_hash", signals.alias("signals")).select(
        "text_hash", "signals.*"
    )
    votes = stage_as_parquet(
        signals_df.select(
            "text_hash",
            *(labeller.vote().alias(labeller.name) for labeller in settings.labellers),
        ).distinct()
    )
    label_model = fit_label_model(votes, labeller_names)

    n_sampled, cutoff = _find_sample_cutoff(votes, settings.max_training_texts)
    is_sampled = F.col("text_hash") <= cutoff
    n_shards = n_sampled // _EXAMPLES_PER_TASK + 1
    labels = votes.where(is_sampled).select(
        "text_hash", label_model.posterior().alias("good")
    )
    examples = _vectorize_texts(
        texts.where(is_sampled).distinct().join(labels, "text_hash"), n_features
    )

    shards = examples.withColumn("share", F.pmod("text_hash", F.lit(n_shards))).groupBy(
        "share"
    )
    shard_weights = shards.applyInArrow(
        lambda shard: _run_gradient_descent(shard, label_model, settings),
        "bucket long, weight double",
    )
    mean_weights = collect_as_arrow(
        shard_weights.groupBy("bucket").agg(F.sum("weight") / n_shards)
    )
    weights = np.zeros(n_features)
    weights[mean_weights[0].to_numpy()] = mean_weights[1].to_numpy()
    return QualityClassifier(label_model, weights)


def _run_gradient_descent(
    examples: pa.Table, label_model: LabelModel, settings: ClassifierSettings
) -> pa.Table:
    """Minimise cross-entropy against the soft labels with mini-batch SGD and return the non-zero weights."""
    minibatches = []
    for batch in (
        examples.sort_by("text_hash").combine_chunks().to_batches(_EXAMPLES_PER_STEP)
    ):
        example_idx = parent_indices(
            lengths_to_bounds(batch["buckets"].value_lengths().to_numpy())
        )
        buckets, values = (
            batch[name].flatten().to_numpy() for name in ("buckets", "values")
        )
        minibatches.append((example_idx, buckets, values, batch["good"].to_numpy()))

    weights = np.zeros(1 << settings.feature_bits)
    learning_rates = (
        np.linspace(settings.learning_rate, 0, settings.steps) / _EXAMPLES_PER_STEP
    )
    for learning_rate, (example_idx, buckets, values, labels) in zip(
        learning_rates, cycle(minibatches)
    ):
        logits = (
            np.bincount(example_idx, weights[buckets] * values, len(labels))
            + label_model.prior_log_odds
        )
        scaled_residuals = learning_rate * (labels - 1 / (1 + np.exp(-logits)))
        np.add.at(weights, buckets, scaled_residuals[example_idx] * values)
    return pa.table(
        {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _find_sample_cutoff(votes: DataFrame, max_samples: int) -> tuple[int, int | None]:
    """Take up to ``max_samples`` of the smallest distinct hashes and return their count and maximum.

    Hashes are uniform, so only the range expected to hold about twice that many needs sorting.
    """
    range_width = min(2**64 * (2 * max_samples + 64) // (votes.count() + 1), 2**64 - 1)
    candidates = votes.select("text_hash").where(
        F.col("text_hash") <= range_width - 2**63
    )
    return tuple(
        candidates.orderBy("text_hash")
        .limit(max_samples)
        .agg(F.count("*"), F.max("text_hash"))
        .first()
    )


def _hashed_features(words: TokenizedBatch, n_features: int) -> list[np.ndarray]:
    """Return three hash buckets per word: the word itself, its shape, and its shape bigram with the previous word."""
    shape = (
        sum(
            flags.view(np.uint8) << bit
            for bit, flags in enumerate(extract_word_features(words))
        ).astype(np.uint64)
        + 1
    )
    prev_shape = np.roll(shape, 1) + 1
    prev_shape[words.bounds[:-1][words.counts > 0]] = 1
    features = (words.hashes(), shape, prev_shape << 16 | shape)
    return [
        (feature * np.uint64(_HASH_MULTIPLIER) >> 32).astype(np.int64) & n_features - 1
        for feature in features
    ]


def _vectorize_texts(examples: DataFrame, n_features: int) -> DataFrame:
    """Replace the ``text`` column with a sparse feature vector, stored as ``buckets`` and ``values``."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            words, n_rows = TokenizedBatch(chunk["text"]), len(chunk)
            flat_idx = [
                words.text_of * n_features + buckets
                for buckets in _hashed_features(words, n_features)
            ]
            flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
            text_idx, bucket = np.divmod(flat_idx, n_features)
            bounds = np.searchsorted(text_idx, np.arange(n_rows + 1)).astype(np.int32)
            features = {
                "buckets": bucket.astype(np.int32),
                "values": counts / (words.counts[text_idx] + _DAMPING_WORDS),
            }
            list_columns = {
                name: pa.ListArray.from_arrays(bounds, values)
                for name, values in features.items()
            }
            yield pa.record_batch(
                {"text_hash": chunk["text_hash"], "good": chunk["good"]} | list_columns
            )

    return examples.mapInArrow(
        vectorize_batches,
        "text_hash long, good double, buckets array<int>, values array<double>",
    )
