from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)

WORDS = st.lists(st.integers(0, 6), max_size=25)


def detect_licenses(spark, texts: list[str]) -> list[dict]:
    rows_by_id = collect_by_id(scan_licenses(make_documents(spark, texts)))
    return [rows_by_id[i] for i in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [values[index] for index in longest_increasing_subsequence(values)]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(patience_alignment(template, template)) == len(template)


def test_aligns_words_unique_only_within_gap():
    assert patience_alignment("x a y B z a w".split(), "a B a".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_identifies_and_locates_every_template(spark):
    texts = [
        f"{generate_prose(1, 60)} naïve… {template.text} {generate_prose(2, 60)}"
        for template in TEMPLATES
    ]
    for template, text, actual in zip(
        TEMPLATES, texts, detect_licenses(spark, texts), strict=True
    ):
        assert (actual["license"], actual["coverage"], actual["n_matches"]) == (
            template.license,
            1.0,
            1,
        )
        assert text[
            actual["matches"][0]["start"] : actual["matches"][0]["end"]
        ] == template.text.strip(" \n.:")


def test_detects_reworded_repeated_and_widely_separated_notices(spark):
    mit_text = TEMPLATES[0].text
    reworded = (
        mit_text.upper()
        .replace("ANY PERSON", "anybody at all")
        .replace('"', "”")
        .replace("\n", "\n * ")
    )
    long_text = f"All rights reserved. {generate_prose(3, 200_000)} Licensed under CC BY-NC 4.0."
    actual = detect_licenses(
        spark, [reworded, mit_text * 3, "All rights reserved. " * 50, long_text]
    )
    assert actual[0]["license"] == "MIT" and 0.9 < actual[0]["coverage"] < 1
    assert [match["coverage"] for match in actual[1]["matches"]] == [1.0] * 3
    assert actual[2]["n_matches"] == 50
    assert [match["license"] for match in actual[3]["matches"]] == [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_near_misses_and_edge_case_texts_have_no_matches(spark):
    scrambled = " ".join(sorted(TEMPLATES[0].text.split()))
    texts = [
        *EDGE_CASE_TEXTS,
        scrambled,
        "Released under the BSD License.",
        "All rights",
        "reserved",
        "MIT is a school",
    ]
    for actual in detect_licenses(spark, texts):
        assert (actual["license"], actual["coverage"], actual["matches"]) == (
            None,
            0.0,
            [],
        )


def test_query_detects_exactly_the_expected_licenses(spark, medium_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    actual = collect_by_id(queries.license_scan(spark, medium_dir))
    for row in read_parquet_rows(medium_dir, "documents"):
        expected = {
            name
            for phrase, name in notices.items()
            if phrase.lower() in (row["text"] or "").lower()
        }
        assert {
            match["license"] for match in actual[row["doc_id"]]["matches"]
        } == expected
    assert {row["license"] for row in actual.values()} == {None, *notices.values()}
