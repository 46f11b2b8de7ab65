"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Exact distances are computed one pair of tiles at a time, using XOR and popcount. Fingerprints are sorted by popcount
before being split into tiles, so a pair of tiles whose popcounts are too far apart can be skipped.

Comparing all tiles in a corpus would take quadratic time, so tiles are formed within LSH buckets (cells). Two
fingerprints within distance r agree on at least one of r + 1 bands of bits, and each band's value is hashed to a
cell. Every near-duplicate pair therefore shares a cell, while the average cell size stays stable as the corpus grows.
"""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.llm.arrays import python_values
from tillwise.llm.components import UnionFind, connected_components
from tillwise.llm.joins import lookup_join, salted_lookup
from tillwise.llm.text import map_slices, text_or_empty
from tillwise.sources.scratch import stage_as_parquet

SHINGLE_SEED = 42

# Sized so that a pair of tiles fits in the CPU cache.
TILE_ROWS = 256

# A skewed cell with more than this multiple of the target rows is split into parts, compared pairwise in separate tasks.
_CELLS_PER_PART = 4


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text, as a signed long.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64 of more
    than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words is one shingle, and
    a text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = python_values(texts.cast(pa.large_binary()))
        return pa.array(
            [
                _simhash(text_bytes.lower().split(), shingle_words)
                for text_bytes in encoded
            ],
            pa.int64(),
        )

    return map_slices(text, lambda: fingerprint_batch, "long")


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and so form one group. Rows that share an id count as one document with
    their minimum fingerprint. Rows with a null id are dropped. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    fingerprints = docs_with_id.select(
        F.col("doc_id").cast("long"),
        fingerprint(text_or_empty("text"), shingle_words).alias("bits"),
    )
    return group_fingerprints(
        fingerprints.groupBy("doc_id").agg(F.min("bits").alias("fingerprint")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Rows that share this id are deduplicated, with a text hash as the tiebreaker. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("tie"))
    deduplicated = (
        docs_with_id.withColumn("tie", F.xxhash64("row.text"))
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return (
        deduplicated.join(hint_shuffle_join(canonical_ids), "doc_id", "semi")
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, cell_rows: int = 4096
) -> DataFrame:
    """Add ``component_id`` to rows that have a unique ``doc_id`` and a ``fingerprint``.

    Fingerprints are deduplicated before the search. ``cell_rows`` controls task size and does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    fingerprints = stage_as_parquet(fingerprints)
    distinct_fingerprints = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    def compare_part_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _compare_parts(table, key[-2].as_py(), key[-1].as_py(), max_distance)

    part_pairs = _assign_to_cells(
        distinct_fingerprints, max_distance, cell_rows
    ).groupBy("band", "cell", "low_part", "high_part")
    components = connected_components(
        part_pairs.applyInArrow(compare_part_pair, "node long, parent long")
    )
    labelled = distinct_fingerprints.join(hint_shuffle_join(components), "node", "left")
    labels = labelled.select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return salted_lookup(fingerprints, labels, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def _assign_to_cells(
    distinct_fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Assign each fingerprint to one cell per band, with a row for each pair of cell parts that includes its part."""
    n_cells = distinct_fingerprints.count() // cell_rows + 1
    part_rows = cell_rows * _CELLS_PER_PART
    band_bounds = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    bands = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", low), 64 - high + low)
        for low, high in pairwise(band_bounds)
    ]
    cells = F.array(*(F.pmod(F.xxhash64(bits), F.lit(n_cells)) for bits in bands))
    assignments = distinct_fingerprints.select(
        "*", F.posexplode(cells).alias("band", "cell")
    )

    part_counts = assignments.groupBy("band", "cell").agg(
        F.ceil(F.count("*") / part_rows).alias("n_parts")
    )
    assignments = lookup_join(
        assignments, part_counts.where("n_parts > 1"), ["band", "cell"], "node"
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    assignments = assignments.withColumn("part", F.pmod(F.xxhash64("node"), n_parts))
    assignments = assignments.withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    pair_cols = {
        "low_part": F.least("part", "met"),
        "high_part": F.greatest("part", "met"),
    }
    return assignments.withColumns(pair_cols).drop("met", "n_parts")


def _compare_parts(
    table: pa.Table, low_part: int, high_part: int, max_distance: int
) -> pa.Table:
    """Return a spanning forest of the near-duplicate edges between two parts of a cell, or within one part."""
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    part = table["part"].to_numpy()
    forest = UnionFind(table["node"].to_numpy())
    for left_tile, right_tile in find_candidate_tile_pairs(
        fingerprints, part == low_part, part == high_part, max_distance
    ):
        left_matches, right_matches = np.nonzero(
            np.bitwise_count(fingerprints[left_tile, None] ^ fingerprints[right_tile])
            <= max_distance
        )
        forest.link(left_tile[left_matches], right_tile[right_matches])
    has_parent = forest.roots() != forest.nodes
    return pa.table(
        {"node": forest.nodes[has_parent], "parent": forest.roots()[has_parent]}
    )


def find_candidate_tile_pairs(
    fingerprints: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    max_distance: int,
) -> list[tuple]:
    """Return the tile pairs, as indices into ``fingerprints``, that may contain a match between left and right rows.

    The difference between two fingerprints' popcounts is a lower bound on their Hamming distance.
    """
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    order = np.argsort(popcounts, kind="stable")
    is_self_join = np.array_equal(left_mask, right_mask)

    def split_into_tiles(mask: np.ndarray) -> list[np.ndarray]:
        rows = order[mask[order]]
        return [
            rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)
        ]

    def compute_popcount_gap(left_tile: np.ndarray, right_tile: np.ndarray) -> int:
        return max(
            popcounts[right_tile[0]] - popcounts[left_tile[-1]],
            popcounts[left_tile[0]] - popcounts[right_tile[-1]],
        )

    right_tiles = split_into_tiles(right_mask)
    return [
        (left_tile, right_tile)
        for tile_idx, left_tile in enumerate(split_into_tiles(left_mask))
        for right_tile in right_tiles[tile_idx if is_self_join else 0 :]
        if compute_popcount_gap(left_tile, right_tile) <= max_distance
    ]
