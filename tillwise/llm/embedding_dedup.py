"""Group near-duplicate embeddings with a product-quantisation (PQ) index.

Each distinct vector is stored in one inverted list as the PQ codes of its residual, and probes the nearby lists.
Within a list, table lookups give its approximate distance to each member. A member is a candidate if that distance,
minus the member's quantisation error, is within the search radius; by the triangle inequality this filter has no
false negatives. Candidates are then verified by exact cosine similarity. Tasks emit link counts and spanning forests
rather than individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.functions.vectors import squared_norms
from tillwise.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    parent_indices,
)
from tillwise.llm.components import UnionFind, connected_components
from tillwise.llm.joins import lookup_join, salted_lookup
from tillwise.llm.product_quantiser import ProductQuantiser, asymmetric_distances
from tillwise.sources.scratch import stage_as_parquet
from tillwise.sources.small_tables import collect_as_arrow, create_small_table

_INVERTED_LIST_KEY = ["label", "size", "list_no"]
_LINKS_SCHEMA = "node long, parent long, n_links long"
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the product-quantisation index.

    The quantiser is fitted on a hash-based sample of at most ``sample_size`` vectors, then used to index all vectors.
    ``recall`` is the target recall for pairs exactly at the similarity threshold; 1 makes the search exact.
    The largest label gets about ``list_size`` vectors per cell, provided the sample supports that many cells. Splitting
    cells multiplies the probes, so they are only split enough to keep the mean list size within ``max_list_size``.
    A list with more than ``task_rows`` members or probes is partitioned, and each pair of member and probe partitions
    is searched in a separate task.
    """

    recall: float = 0.999
    sample_size: int = 32_768
    list_size: int = 128
    max_list_size: int = 4096
    subspace_size: int = 8
    task_rows: int = 8192


def group_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each ``vec_id``.

    Two vectors are linked if they have the same ``label`` and dimension, and a double-precision cosine similarity of
    at least ``min_cosine``. A vector is never linked if its label is null, or if it is null, empty, all zeros or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest in sort order. Rows with a
    null id are dropped. Columns other than ``vec_id``, ``embedding`` and ``label`` are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    rows = stage_as_parquet(_deduplicate_by_id(vectors))
    by_digest = rows.where("digest IS NOT NULL").groupBy("label", "size", "digest")
    distinct = by_digest.agg(F.min("vec_id"), F.count("*"), F.first("embedding"))
    distinct = stage_as_parquet(
        distinct.toDF("label", "size", "digest", "node", "copies", "embedding")
    )

    links = stage_as_parquet(_find_links(distinct, min_cosine, settings))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    lookup = distinct.join(hint_shuffle_join(link_counts), "node", "left").join(
        hint_shuffle_join(connected_components(links)), "node", "left"
    )
    lookup = lookup.selectExpr(
        "digest",
        "nvl(n_others, 0) + copies - 1 AS n",
        "nvl(component_id, node) AS least",
    )
    result = salted_lookup(
        rows.select("vec_id", "digest"), lookup, ["digest"], "vec_id"
    )
    result = result.selectExpr(
        "vec_id", "nvl(n, 0) AS n_links", "nvl(least, vec_id) AS component_id"
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep one row per ``vec_id`` and add a 128-bit ``digest`` of its label and vector, or null if either is invalid."""
    by_id = vectors.where(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    rows = by_id.agg(F.max(F.struct("label", "embedding")).alias("vector")).select(
        "vec_id", "vector.*"
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    return rows.withColumns(
        {"size": F.size("embedding"), "digest": F.when(is_valid, digest)}
    )


def _find_links(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Link distinct vectors by similarity, returning rows of ``node``, a connected ``parent`` and a partial count."""
    label_counts = vectors.groupBy("label", "size").count()
    n_vectors, max_count, max_dim = label_counts.agg(
        F.sum("count"), F.max("count"), F.max("size")
    ).first()
    if not n_vectors:
        return create_small_table(vectors.sparkSession, [], _LINKS_SCHEMA)

    hash_bucket = F.pmod(F.col("digest.low"), F.lit(n_vectors))
    sample = (
        vectors.where(hash_bucket < 2 * settings.sample_size + 64)
        .orderBy("digest")
        .limit(settings.sample_size)
    )
    sample = _normalize_vectors(
        collect_as_arrow(sample.select("embedding"))["embedding"], max_dim
    )
    n_lists = max(max_count // settings.list_size, 1)
    min_lists = math.ceil(max_count / settings.max_list_size)
    quantiser = ProductQuantiser.fit(
        sample, n_lists, settings.subspace_size, min_cosine, settings.recall, min_lists
    )

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        return _search_list(
            rows,
            key[_INVERTED_LIST_KEY.index("list_no")].as_py(),
            quantiser,
            min_cosine,
        )

    assignments = _assign_to_inverted_lists(
        stage_as_parquet(_build_index(vectors, quantiser)), settings.task_rows
    )
    return assignments.groupBy(
        *_INVERTED_LIST_KEY, "member_part", "probe_part"
    ).applyInArrow(search, _LINKS_SCHEMA)


def _build_index(vectors: DataFrame, quantiser: ProductQuantiser) -> DataFrame:
    """Add each vector's assigned list (``home``), probed lists (``probes``), PQ ``codes`` and quantisation ``error``."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (
            batch[i : i + _BLOCK_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BLOCK_ROWS)
        ):
            unit_vectors = _normalize_vectors(block, quantiser.centres.shape[1])
            assigned_lists, probing_rows, probed_lists = quantiser.lists_of(
                unit_vectors
            )
            codes, error = quantiser.encode(unit_vectors, assigned_lists)
            offsets = lengths_to_bounds(np.bincount(probing_rows))
            probes = pa.ListArray.from_arrays(
                offsets.astype(np.int32), probed_lists.astype(np.int32)
            )
            codes = to_binary_array(
                codes, np.arange(len(codes) + 1) * codes.shape[1]
            ).cast(pa.binary())
            yield pa.StructArray.from_arrays(
                [assigned_lists.astype(np.int32), probes, codes, error], field_names
            )

    field_names = ["home", "probes", "codes", "error"]
    encode_udf = F.arrow_udf(
        encode, "home int, probes array<int>, codes binary, error double"
    ).asNondeterministic()
    return (
        vectors.withColumn("entry", encode_udf("embedding"))
        .select("*", "entry.*")
        .drop("entry", "digest")
    )


def _assign_to_inverted_lists(index: DataFrame, task_rows: int) -> DataFrame:
    """Emit a row per list member and probe, replicating members across probe partitions and vice versa."""
    members = index.withColumns({"list_no": F.col("home"), "is_member": F.lit(True)})
    probes = index.select(
        "*", F.explode("probes").alias("list_no"), F.lit(False).alias("is_member")
    )
    rows = members.unionByName(
        probes.drop("probes", "codes", "error"), allowMissingColumns=True
    )

    is_member = F.col("is_member")
    part_counts = rows.groupBy(*_INVERTED_LIST_KEY).agg(
        *(F.ceil(F.count_if(side) / task_rows) for side in (is_member, ~is_member))
    )
    oversized = part_counts.toDF(
        *_INVERTED_LIST_KEY, "member_parts", "probe_parts"
    ).where("probe_parts > 1")
    member_parts, probe_parts = (
        F.greatest(name, F.lit(1)) for name in ("member_parts", "probe_parts")
    )
    own_part = F.pmod(
        F.xxhash64("node"), F.when(is_member, member_parts).otherwise(probe_parts)
    )
    other_part = F.explode(
        F.sequence(F.lit(0), F.when(is_member, probe_parts).otherwise(member_parts) - 1)
    )
    rows = lookup_join(rows, oversized, _INVERTED_LIST_KEY, "node").select(
        "*", own_part.alias("own"), other_part.alias("met")
    )
    return rows.selectExpr(
        "*",
        "if(is_member, own, met) AS member_part",
        "if(is_member, met, own) AS probe_part",
    )


def _search_list(
    rows: pa.Table, list_no: int, quantiser: ProductQuantiser, min_cosine: float
) -> pa.Table:
    """Match the probes in ``rows`` against the members, returning a spanning forest with per-node link counts."""
    ids, n_copies, assigned_lists = (
        rows[name].to_numpy() for name in ("node", "copies", "home")
    )
    is_member = rows["is_member"].to_numpy()
    unit_vectors = _normalize_vectors(rows["embedding"], quantiser.centres.shape[1])
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(~is_member)
    entries = rows.select(["codes", "error", "probes"]).take(members)
    codes = flatten_bytes(entries["codes"].combine_chunks())[0].reshape(
        len(members), len(quantiser.codebooks)
    )
    squared_radii = (
        math.sqrt(2 - 2 * min_cosine) + entries["error"].to_numpy()
    ) ** 2 + 1e-4
    probing_members = parent_indices(
        lengths_to_bounds(pc.list_value_length(entries["probes"]).to_numpy())
    )
    probed_lists = pc.list_flatten(entries["probes"]).to_numpy()

    forest = UnionFind(ids)
    n_links = np.zeros(len(ids), np.int64)
    for block in (
        probes[i : i + _BLOCK_ROWS] for i in range(0, len(probes), _BLOCK_ROWS)
    ):
        # A pair is compared twice if each vector probes the other's list. Count it only when the probe's id is smaller.
        block_lists, list_idx = np.unique(assigned_lists[block], return_inverse=True)
        is_mutual = np.zeros((len(members), len(block_lists)), bool)
        in_block = np.isin(probed_lists, block_lists)
        is_mutual[
            probing_members[in_block],
            np.searchsorted(block_lists, probed_lists[in_block]),
        ] = True
        should_count = ~is_mutual[:, list_idx] | (ids[block] < ids[members, None])

        distances = asymmetric_distances(
            quantiser.distance_tables(unit_vectors[block], list_no), codes
        )
        is_candidate = should_count & (distances <= squared_radii[:, None])
        has_candidate = is_candidate.any(axis=1)
        candidates = members[has_candidate]
        is_link = is_candidate[has_candidate] & (
            unit_vectors[candidates] @ unit_vectors[block].T >= min_cosine
        )
        n_links[candidates] += is_link @ n_copies[block]
        n_links[block] += n_copies[candidates] @ is_link
        member_idx, probe_idx = np.nonzero(is_link)
        forest.link(candidates[member_idx], block[probe_idx])

    link_counts = np.bincount(forest.node_of_row, n_links).astype(np.int64)
    return pa.table(
        {"node": forest.nodes, "parent": forest.roots(), "n_links": link_counts}
    ).filter(link_counts > 0)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision and zero-pad them to ``dim`` dimensions."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        np.asarray(pc.list_flatten(vectors))
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(squared_norms(matrix))[:, None]
