"""Reject documents whose text statistics are outliers for their language and source.

Distributions differ between languages and sources, so the thresholds are not fixed. Each statistic gets a quantile
sketch per language and source. Outlier bounds (Tukey fences) are derived from the quartiles and joined to documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import quantile_sketch
from tillwise.llm.arrays import factorize_pairs
from tillwise.llm.joins import lookup_join
from tillwise.llm.text import TokenizedBatch, map_slices, text_or_empty
from tillwise.sources.scratch import stage_as_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Base rule: texts that are too short for reliable ratios, or mostly repeats, always fail and are excluded from fitting.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of two ``COUNT_COLUMNS``. High outliers fail, as do low ones if ``two_sided``.

    ``min_spread`` is a floor on the interquartile range. Without it, a group in which most texts have no symbols
    would reject any text that has one. ``padding`` is added to the denominator as smoothing, so that one line in
    three scores lower than ten in thirty.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False
    padding: int = 0

    def value(self) -> Column:
        return F.try_divide(self.numerator, F.col(self.denominator) + self.padding)


@dataclass(frozen=True)
class RuleSettings:
    """Outlier detection settings. Fences lie ``spreads`` interquartile ranges beyond the quartiles.

    A group with fewer than ``min_documents`` falls back to the merged sketches of its language, then of the corpus.
    """

    rules: Sequence[QualityRule] = (
        QualityRule(
            "word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True
        ),
        QualityRule("symbols", "n_symbols", "n_words", min_spread=0.03),
        QualityRule(
            "duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1, padding=5
        ),
        QualityRule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
    )
    spreads: float = 3.0
    min_documents: int = 100


def judge_documents(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    A null text is treated as empty: its counts are 0 and it fails the base rule. A null language or source is grouped
    as the empty string. Fences are inclusive. Duplicate rows and rows with a null id are all counted and each get a
    result. Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    stats = stage_as_parquet(_compute_text_stats(docs))
    results = _apply_fences(stats, fit_fences(stats, settings), settings)
    return results.select(
        "doc_id",
        *COUNT_COLUMNS[:-1],
        "base_failed",
        "kept",
        COUNT_COLUMNS[-1],
        "failed_rules",
    )


def filter_documents(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that ``judge_documents`` marks as ``kept``, with all their columns.

    Statistics are computed once to fit the fences and again to apply them, which is cheaper than shuffling the texts.
    """
    fences = fit_fences(_compute_text_stats(docs), settings)
    return (
        _apply_fences(
            _compute_text_stats(docs, F.struct("*").alias("row")), fences, settings
        )
        .where("kept")
        .select("row.*")
    )


def fit_fences(stats: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return ``fences`` for each ``lang`` and ``source``: a map from rule name to ``low`` and ``high`` bounds."""
    passing = stats.where(~F.col("base_failed"))
    values = passing.unpivot(
        list(_GROUP_KEYS),
        [rule.value().alias(rule.name) for rule in settings.rules],
        "rule",
        "value",
    )
    sketches = quantile_sketch.build_sketches(values, [*_GROUP_KEYS, "rule"], "value")

    # Roll up each sketch to three scopes: group, language and corpus. A null key means all sources or all languages.
    scopes = F.expr("stack(3, lang, source, lang, null, null, null) AS (lang, source)")
    merged = quantile_sketch.merge_sketches(
        sketches.select(scopes, "rule", "bucket", "n"), [*_GROUP_KEYS, "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, [*_GROUP_KEYS, "rule"], {"q1": 0.25, "q3": 0.75}
    )
    min_spreads = F.create_map(
        *(
            F.lit(item)
            for rule in settings.rules
            for item in (rule.name, rule.min_spread)
        )
    )
    margin = settings.spreads * F.greatest(
        F.col("q3") - F.col("q1"), min_spreads[F.col("rule")]
    )
    entry = F.struct(
        "rule",
        F.struct(
            (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high")
        ),
    )
    is_usable_scope = (F.max("n") >= settings.min_documents) | F.col("lang").isNull()
    scope_fences = quartiles.groupBy(*_GROUP_KEYS).agg(
        F.when(is_usable_scope, F.map_from_entries(F.collect_list(entry))).alias("own")
    )
    scope_fences = stage_as_parquet(scope_fences)

    corpus_fences = scope_fences.where("lang IS NULL").select("own").scalar()
    language_fences = scope_fences.where("lang IS NOT NULL AND source IS NULL").select(
        "lang", F.col("own").alias("language")
    )
    group_fences = lookup_join(
        scope_fences.where("source IS NOT NULL"), language_fences, ["lang"], "source"
    )
    return group_fences.select(
        *_GROUP_KEYS, F.coalesce("own", "language", corpus_fences).alias("fences")
    )


def _apply_fences(
    stats: DataFrame, fences: DataFrame, settings: RuleSettings
) -> DataFrame:
    def is_outlier(rule: QualityRule) -> Column:
        fence = F.col("fences")[rule.name]
        return (rule.value() > fence["high"]) | (
            F.lit(rule.two_sided) & (rule.value() < fence["low"])
        )

    failed_rules = [
        F.when(~F.col("base_failed") & is_outlier(rule), rule.name)
        for rule in settings.rules
    ]
    results = lookup_join(stats, fences, _GROUP_KEYS, "doc_id").withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _compute_text_stats(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    group_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _GROUP_KEYS
    ]
    counts = map_slices(
        text_or_empty("text"),
        lambda: count_texts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    stats = (
        docs.select("doc_id", *group_cols, *passthrough_cols, counts.alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_COLUMNS`` per text. Blank lines are ignored; a line's first occurrence is not a duplicate."""
    words = TokenizedBatch(texts)
    lines = TokenizedBatch(texts, separators=b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(factorize_pairs(lines.text_of, lines.codes), return_index=True)[1]
    ] = False
    counts = (
        words.counts,
        words.characters(),
        words.count_bytes(SYMBOLS),
        lines.count_words(has_word & is_duplicate),
        words.count_words(words.in_repeated_window(REPEAT_WINDOW)),
        lines.count_words(has_word),
    )
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)
