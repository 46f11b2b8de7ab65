import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import collect_rows, reference_components
from tillwise.llm.components import UnionFind, connected_components
from tillwise.llm.joins import salted_lookup
from tillwise.sources.small_tables import create_small_table


def make_graph() -> list[tuple[int, int]]:
    """Build a shuffled path, a star centred on its max node, sparse random edges, a self-loop and a duplicate edge."""
    rng = random.Random(1)
    path = pairwise(rng.sample(range(-40, 40), 80))
    star = [(999, leaf) for leaf in range(700, 999)]
    sparse = [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    return [*path, *star, *sparse, (2000, 2000), (3000, 3001), (3001, 3000)]


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_connected_components_match_reference(request, session):
    spark = request.getfixturevalue(session)
    expected = reference_components(
        {node for edge in make_graph() for node in edge}, make_graph()
    )
    actual = collect_rows(
        connected_components(
            create_small_table(spark, make_graph(), "node long, parent long")
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        pair for pair in expected.items() if len({*pair}) > 1
    )


def test_union_find_accepts_edges_in_batches():
    ids = np.array(make_graph()).ravel()
    union_find = UnionFind(ids)
    for batch in np.array_split(np.arange(0, len(ids), 2), 7):
        union_find.link(batch, batch + 1)
    assert dict(zip(union_find.nodes, union_find.roots())) == reference_components(
        ids, make_graph()
    )


def test_salted_lookup_matches_left_join(spark):
    skewed_df = spark.range(300).select(
        "id", F.expr("CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id % 7 END AS key")
    )
    actual = salted_lookup(
        skewed_df,
        spark.range(5).selectExpr("id AS key", "id * 10 AS value"),
        ["key"],
        "id",
    ).collect()
    assert sorted(row.id for row in actual) == list(range(300))
    assert all(
        row.value == (row.key * 10 if row.key in range(5) else None) for row in actual
    )
