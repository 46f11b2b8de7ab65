import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    collect_rows,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.repeated_passages import (
    _PassageMatcher,
    remove_repeated_passages,
    rewrite_documents,
)

split_words = re.compile("[^ \t-\r]+").findall


def assert_matches_brute_force(actual: dict, texts: dict, window_size: int) -> None:
    seen = set()
    assert actual.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text or ""), set()
        for start in range(len(words) - window_size + 1):
            if (window := " ".join(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        assert actual[doc_id]["n_removed_words"] == len(removed_positions)
        assert split_words(actual[doc_id]["text"] or "") == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        spans = [
            text[span["start"] : span["end"]]
            for span in actual[doc_id]["removed_spans"]
        ]
        assert split_words(" ".join(spans)) == [
            words[i] for i in sorted(removed_positions)
        ]
        assert removed_positions or actual[doc_id]["text"] == text


def test_query_matches_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(medium_dir, "documents")
    }
    actual = collect_by_id(queries.repeated_passages(spark, medium_dir))
    assert_matches_brute_force(actual, texts, 50)
    assert any(row["n_removed_words"] for row in actual.values())


def test_min_passage_length_boundary_in_edge_case_and_long_texts(spark):
    below_threshold = generate_prose(1, 49)
    at_threshold = generate_prose(2, 50) + "é"
    texts = [
        f"p {below_threshold} q {at_threshold} r",
        f"s {below_threshold} t\n{at_threshold.replace(' ', '  ')}\n\nu",
        *EDGE_CASE_TEXTS,
    ]
    texts.append(f"{generate_prose(3, 100_000)} ü {at_threshold}")
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert_matches_brute_force(actual, dict(enumerate(texts)), 50)
    assert actual[1]["text"] == f"s {below_threshold} t\nu"
    assert actual[len(texts) - 1]["text"].endswith(" ü")


@pytest.mark.parametrize(
    ("size", "lane_rows", "batch_rows"),
    [(9, 2000, 10_000), (9, 15, 150), (1, 2000, 10_000)],
)
def test_skewed_seeds_match_brute_force_regardless_of_partitioning(
    spark, size, lane_rows, batch_rows
):
    session = spark.newSession()
    rng = random.Random(size)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randrange(60)))
        for doc_id in rng.sample(range(-500, 500), 150)
    }
    docs_df = make_documents(session, list(texts.values()), ids=list(texts))
    assert_matches_brute_force(
        collect_by_id(remove_repeated_passages(docs_df, size, lane_rows)), texts, size
    )


def test_removes_periodic_repeats_within_and_across_documents(spark):
    periodic_texts = [
        f"{generate_prose(period, period)} " * (300 // period)
        for period in (1, 2, 7, 16, 34, 35, 36, 60)
    ]
    texts = [
        *periodic_texts,
        *(f"{text} break {text[:400]}" for text in periodic_texts),
        " ".join(periodic_texts),
        "0 " * 50,
        "1 " * 51,
        "0 " * 49,
    ]
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert_matches_brute_force(actual, dict(enumerate(texts)), 50)


@pytest.mark.parametrize("period", [1, 3, 20])
def test_retained_suffix_count_is_bounded_for_long_periodic_text(period):
    batch = pa.record_batch(
        {
            "place": [1],
            "text_hash": [1],
            "text": [f"{generate_prose(5, period)} " * 50_000],
        }
    )
    assert sum(map(len, _PassageMatcher(50, 16).retain_suffixes(iter([batch])))) <= 4


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(4, 70)
    docs_df = make_documents(
        spark, [f"{text} tail", text, text, text, ""], ids=[None, 3, 3, 8, 9]
    )
    actual = [
        (row["doc_id"], row["text"]) for row in collect_rows(rewrite_documents(docs_df))
    ]
    assert sorted(actual, key=str) == [(3, text), (3, text), (9, ""), (None, "tail")]
