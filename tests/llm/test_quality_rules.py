import math
import random
import re
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    collect_rows,
    read_parquet_rows,
)
from tillwise.llm import quantile_sketch, queries
from tillwise.llm.quality_rules import RuleSettings, filter_documents, judge_documents
from tillwise.sources.small_tables import create_small_table


def reference_counts(text: str | None) -> dict:
    word_pattern = re.compile("[^ \t-\r]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def inject_symbols(text: str) -> str:
    return text.replace("a", "a$")


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    half_repeated_text = " ".join(
        [*map(str, range(25)), *map(str, range(100, 150)), *map(str, range(25))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 49),
        generate_prose(2, 50),
        generate_prose(3, 200_000),
        "a b",
        "c a b c",
        "a",
        half_repeated_text,
    ]
    actual = collect_by_id(judge_documents(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])
    assert not actual[len(texts) - 1]["base_failed"]


def test_query_matches_reference_counts_and_quality_labels(spark, medium_dir):
    actual = collect_by_id(queries.quality_rules(spark, medium_dir))
    for row in read_parquet_rows(medium_dir, "documents"):
        assert reference_counts(row["text"]).items() <= actual[row["doc_id"]].items()
    labeled_rows = [
        label | actual[label["doc_id"]]
        for label in read_parquet_rows(medium_dir, "labels")
    ]
    confusion_matrix = Counter(
        (row["quality"], row["kept"]) for row in labeled_rows if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_outlier_thresholds_are_per_group_with_fallback_for_small_groups(
    request, session
):
    cases = [(generate_prose(seed, 80), ("en", "news"), True) for seed in range(120)]
    cases += [
        (inject_symbols(generate_prose(seed, 80)), ("code", "forum"), True)
        for seed in range(25)
    ]
    symbol_text = inject_symbols(generate_prose(999, 80))
    cases += [
        (symbol_text, ("en", "news"), False),
        (symbol_text, ("code", "forum"), True),
    ]
    cases += [
        (symbol_text, ("code", "tiny"), True),
        (symbol_text, ("en", None), False),
        (symbol_text, (None, None), False),
    ]
    cases += [(generate_prose(998, 80), (None, None), True)]
    texts, groups, expected = zip(*cases)
    docs_df = make_documents(request.getfixturevalue(session), texts, groups=groups)
    settings = RuleSettings(min_documents=20)

    actual = collect_by_id(judge_documents(docs_df, settings))
    assert tuple(actual[doc_id]["kept"] for doc_id in range(len(cases))) == expected
    assert actual[145]["failed_rules"] == ["symbols"]
    assert set(collect_by_id(filter_documents(docs_df, settings))) == {
        doc_id for doc_id, is_kept in enumerate(expected) if is_kept
    }


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    rng = random.Random(5)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(1700)])
    values_df = create_small_table(
        spark,
        [(0, rng.randrange(9), v) for v in [*values, None]],
        "whole int, part int, value double",
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(values_df, ["whole", "part"], "value"), ["whole"]
    )
    quantiles = {"low": 0.1, "median": 0.5, "high": 0.99, "top": 1.0}
    [actual] = collect_rows(
        quantile_sketch.estimate_quantiles(merged_df, ["whole"], quantiles)
    )
    assert actual["n"] == len(values)
    for name, quantile in quantiles.items():
        assert actual[name] == pytest.approx(
            values[math.ceil(quantile * len(values)) - 1], rel=0.0101
        )
