import math

import numpy as np
import pytest

from tests.llm.samples import collect_by_id, reference_components
from tillwise.llm import queries
from tillwise.llm.embedding_dedup import IndexSettings, group_embeddings
from tillwise.llm.product_quantiser import ProductQuantiser, asymmetric_distances
from tillwise.sources.small_tables import create_small_table

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)


def make_near_duplicate_vectors(n: int, crowd: int) -> list[tuple]:
    """Generate random pairs near the similarity threshold, exact duplicates and a cluster around the first vector."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(n, 64))
    neighbours = base + rng.normal(0, 0.38, base.shape)
    cluster = base[0] + rng.normal(0, 0.27, (crowd, 64))
    vectors = np.vstack([base, 3 * neighbours, base[:20], base[:20], cluster]).astype(
        np.float32
    )
    labels = [*range(n), *range(n), *range(20), *range(1, 21), *[0] * crowd]
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            [label % 2 for label in labels],
        )
    )


def brute_force_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        key: (n_links, component[key])
        for key, n_links in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def test_query_has_high_recall_and_no_false_positives(spark, tmp_path):
    rows = make_near_duplicate_vectors(1500, crowd=0)
    create_small_table(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = collect_by_id(queries.embedding_duplicates(spark, str(tmp_path)), "vec_id")
    expected = brute_force_groups(rows)
    assert all(
        actual[key]["n_links"] <= n_links for key, (n_links, _) in expected.items()
    )
    assert all(
        expected[row["component_id"]][1] == expected[key][1]
        for key, row in actual.items()
    )
    assert all(
        row["kept"] == (key == row["component_id"]) for key, row in actual.items()
    )
    assert (
        sum(row["n_links"] for row in actual.values())
        >= 0.99 * sum(n for n, _ in expected.values())
        > 1000
    )


@pytest.mark.parametrize("max_list_size", [4096, 12])
def test_full_recall_is_exact_when_cells_and_oversized_lists_are_split(
    scaled_out, max_list_size
):
    rows = make_near_duplicate_vectors(200, crowd=250)
    settings = IndexSettings(
        recall=1.0,
        sample_size=300,
        list_size=60,
        max_list_size=max_list_size,
        task_rows=70,
    )
    actual = collect_by_id(
        group_embeddings(create_small_table(scaled_out, rows, SCHEMA), 0.93, settings),
        "vec_id",
    )
    assert {
        key: (row["n_links"], row["component_id"]) for key, row in actual.items()
    } == brute_force_groups(rows)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [2.0, 4.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (3, [1.0, 2.0], None),
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], 2),
        (6, [1.0, 2.0, 0.0], 1),
    ]
    actual = collect_by_id(
        group_embeddings(create_small_table(spark, rows, SCHEMA)), "vec_id"
    )
    groups = {key: (row["n_links"], row["component_id"]) for key, row in actual.items()}
    assert groups == {key: (0, key) for key, *_ in rows if key} | {1: (1, 1), 2: (1, 1)}


def test_index_probes_few_lists_and_distances_are_within_quantisation_error():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(3000, 64)))
    quantiser = ProductQuantiser.fit(
        vectors, n_lists=64, subspace_size=8, min_cosine=0.93, recall=0.999
    )
    assigned, query_idx, probed = quantiser.lists_of(vectors)
    assert query_idx[probed == assigned[query_idx]].tolist() == list(
        range(len(vectors))
    )
    assert len(probed) < 0.2 * len(vectors) * quantiser.n_lists

    members = vectors[assigned == 0]
    codes, error = quantiser.encode(members, assigned[assigned == 0])
    estimated = np.sqrt(
        asymmetric_distances(quantiser.distance_tables(vectors[:200], 0), codes)
    )
    exact = np.linalg.norm(members[:, None] - vectors[:200], axis=2)
    assert (np.abs(estimated - exact) <= error[:, None] + 1e-5).all()
    assert (
        estimated - error[:, None] <= math.sqrt(2 - 2 * 0.93)
    ).mean() == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize(("min_lists", "most_probed"), [(1, 0.02), (100_000, 0.004)])
def test_recall_holds_for_unseen_vectors_when_table_is_much_larger_than_sample(
    min_lists, most_probed
):
    sample, left, noise = (
        normalize_vectors(np.random.default_rng(n).normal(size=(8000, 64)))
        for n in range(3)
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * normalize_vectors(
        noise - left * (left * noise).sum(axis=1, keepdims=True)
    )
    quantiser = ProductQuantiser.fit(
        sample,
        10**6,
        subspace_size=8,
        min_cosine=0.93,
        recall=0.995,
        min_lists=min_lists,
    )
    (left_assigned, left_idx, left_probed), (
        right_assigned,
        right_idx,
        right_probed,
    ) = map(quantiser.lists_of, (left, right))
    recalled = np.union1d(
        left_idx[left_probed == right_assigned[left_idx]],
        right_idx[right_probed == left_assigned[right_idx]],
    )
    assert len(recalled) >= 0.99 * len(left)
    assert (
        quantiser.n_lists >= min_lists
        and len(left_probed) < most_probed * len(left) * quantiser.n_lists
    )
