import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    collect_rows,
    reference_components,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.simhash import (
    TILE_ROWS,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    find_candidate_tile_pairs,
)
from tillwise.sources.small_tables import create_small_table


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: fingerprint_by_hand(row["text"])
        for row in read_parquet_rows(small_dir, "documents")
    }
    actual = collect_by_id(queries.simhash_groups(spark, small_dir))
    assert {doc_id: row["fingerprint"] for doc_id, row in actual.items()} == {
        doc_id: f"{v:016x}" for doc_id, v in fingerprints.items()
    }
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == brute_force_groups(fingerprints, 2)
    assert not all(row["kept"] for row in actual.values())


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of bits", generate_prose(1, 20_000)]
    actual = collect_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in sorted(actual)
    ] == list(map(fingerprint_by_hand, texts))
    assert [actual[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    ("session", "max_distance", "cell_rows"),
    [("spark", 2, 4096), ("scaled_out", 3, 30)],
)
def test_groups_match_brute_force_with_transitive_matches_and_skewed_bucket(
    request, session, max_distance, cell_rows
):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [values[0] ^ rng.getrandbits(18) for _ in range(500)] + [values[1]] * 200
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in zip(rng.sample(range(10**6), len(values)), values)
    }
    fingerprints_df = create_small_table(
        request.getfixturevalue(session),
        fingerprints.items(),
        "doc_id long, fingerprint long",
    )
    actual = collect_by_id(group_fingerprints(fingerprints_df, max_distance, cell_rows))
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == brute_force_groups(fingerprints, max_distance)


def test_tile_pairs_are_pruned_by_popcount():
    fingerprints = np.random.default_rng(1).integers(
        0, 2**64, 40 * TILE_ROWS, np.uint64
    )
    all_rows_mask = np.ones(len(fingerprints), bool)
    assert len(
        find_candidate_tile_pairs(fingerprints, all_rows_mask, all_rows_mask, 2)
    ) < 0.5 * (40 * 41 / 2)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 3000)
    other_text = generate_prose(2, 300)
    texts = [
        text,
        text.upper(),
        text + " more",
        text + " more",
        other_text,
        other_text,
        other_text,
    ]
    actual = collect_rows(
        drop_near_duplicates(make_documents(spark, texts, ids=[5, 6, 2, 2, 9, 9, None]))
    )
    assert sorted((row["doc_id"] or 0, row["text"]) for row in actual) == [
        (0, other_text),
        (2, text + " more"),
        (9, other_text),
    ]
