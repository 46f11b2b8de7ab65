"""Pack tokenised documents into as few training sequences as possible, splitting only those that do not fit.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing.
Dual-feasible functions give a lower bound on its sequence count. Partitions that reach the bound are provably optimal
and final; the others are combined into small groups and repacked.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    factorize,
    parent_indices,
)
from tillwise.llm.text import iter_slices, text_or_empty
from tillwise.llm.tokenization import (
    ENCODE_SLICE_BYTES,
    ID_BYTES,
    TokenizerFile,
    make_library_encoder,
    append_end_id,
)
from tillwise.sources.scratch import stage_as_parquet

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)

_PACKED_SCHEMA = ", ".join(
    f"{name} long" for name in ("row_no", "length", *PLACEMENT_COLUMNS)
)
_PARTITIONS_PER_EXCHANGE = 4
_MAX_STEP_FUNCTION = 32


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: TokenizerFile,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents, append ``end_id``, and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``token_ids``. Null and
    empty texts produce one piece containing only the end id. Duplicate rows and rows with a null id each produce their
    own pieces. Only ``doc_id`` and ``text`` are read.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for part in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], ENCODE_SLICE_BYTES)
        ):
            encode = encode or make_library_encoder(tokenizer_file)
            ids, bounds = append_end_id(encode(part["text"]), end_id)
            piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
            doc_idx = parent_indices(piece_bounds)
            piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
            offsets = np.append(bounds[doc_idx] + piece_idx * capacity, len(ids))
            token_ids = to_binary_array(ids, offsets * ID_BYTES).cast(pa.binary())
            columns = [
                part["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 20_000,
    max_exchanges: int = 4,
) -> DataFrame:
    """Pack rows into sequences by ``length`` and add ``PLACEMENT_COLUMNS``, replacing any columns with those names.

    ``offset`` is contiguous from 0 within each sequence. When ``partition_sequences`` equals the lower bound
    ``partition_bound``, the piece's partition is packed optimally. Pieces of equal length are placed in input order.
    A length that is null or outside 1 to ``capacity`` raises an error.
    Packing uses only the lengths; the other columns are joined back at the end.
    """
    staged_df = stage_as_parquet(
        pieces_df.select(
            F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("row")
        )
    )
    n_partitions = staged_df.count() // partition_pieces + 1
    partition = F.pmod(F.xxhash64("row_no"), F.lit(n_partitions)).alias("partition")
    lengths_df = staged_df.select(
        "row_no", F.col("row.length").cast("long").alias("length"), partition
    )
    packed_df = stage_as_parquet(
        lengths_df.groupBy("partition").applyInArrow(
            lambda table: _pack_partition(table, capacity), _PACKED_SCHEMA
        )
    )

    exceeds_bound = F.col("partition_sequences") > F.col("partition_bound")
    optimal_dfs = []
    prev_excess = None
    for iteration in range(max_exchanges):
        excess_df = packed_df.where(exceeds_bound).select(
            "partition", F.expr("partition_sequences - partition_bound AS excess")
        )
        n_to_repack, excess = (
            excess_df.distinct().agg(F.count("*"), F.sum("excess")).first()
        )
        if n_to_repack < 2 or excess == prev_excess:
            break
        group = F.pmod(
            F.xxhash64("partition", F.lit(iteration)),
            F.lit(-(-n_to_repack // _PARTITIONS_PER_EXCHANGE)),
        )
        repack_groups = (
            packed_df.where(exceeds_bound).withColumn("group", group).groupBy("group")
        )
        optimal_dfs.append(packed_df.where(~exceeds_bound))
        packed_df = stage_as_parquet(
            repack_groups.applyInArrow(
                lambda table: _repack_partitions(table, capacity), _PACKED_SCHEMA
            )
        )
        prev_excess = excess

    joined_df = staged_df.join(
        hint_shuffle_join(reduce(DataFrame.union, optimal_dfs, packed_df)), "row_no"
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in pieces_df.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    return joined_df.select(*input_cols, *PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into per-sequence ``token_ids``, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    assembled_df = sequences_df.select(
        "sequence_id", "pieces.doc_id", "pieces.length", token_ids
    )
    return assembled_df.toDF("sequence_id", "doc_ids", "lengths", "token_ids")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    assignments = []
    n_bins = 0
    for length in lengths[order].tolist():
        pos = bisect_left(free_sizes, length)
        if pos == len(free_sizes):
            free_size = capacity
            bin_idx = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[pos]
            bin_idx = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[pos]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_idx)
        assignments.append(bin_idx)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count from two families of dual-feasible functions (Fekete and Schepers, 2001).

    A dual-feasible function transforms lengths so that any items that fit in one bin still fit. The transformed total
    divided by the capacity is therefore a lower bound.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cum_counts = lengths_to_bounds(counts)
    cum_lengths = lengths_to_bounds(sizes * counts)

    # Items shorter than the threshold count as zero; items longer than capacity - threshold count as a full bin.
    thresholds = np.arange(capacity // 2 + 1)
    lo = np.searchsorted(sizes, thresholds)
    hi = np.searchsorted(sizes, capacity - thresholds, "right")
    totals = (
        cum_lengths[hi] - cum_lengths[lo] + capacity * (len(lengths) - cum_counts[hi])
    )

    # Round lengths down to steps of capacity / (k + 1), each worth capacity / k. Exact multiples are unchanged.
    k = np.arange(1, _MAX_STEP_FUNCTION + 1)
    steps, remainder = np.divmod(np.outer(k + 1, sizes), capacity)
    totals_times_k = (
        np.where(remainder == 0, np.outer(k, sizes), steps * capacity) @ counts
    )
    return int(
        max(
            (-(-totals // capacity)).max(), (-(-totals_times_k // (k * capacity))).max()
        )
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("row_no")
    lengths = pieces["length"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every length must be from 1 to {capacity}")
    return _build_placement_table(
        pieces,
        best_fit_decreasing(lengths, capacity),
        pieces["partition"][0].as_py(),
        capacity,
    )


def _repack_partitions(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack the underfilled sequences in a group of partitions and redistribute all sequences across the group.

    The new packing is accepted unless it needs more sequences. Sequences are assigned fullest first, balancing piece
    counts, so that unused capacity is concentrated in the last partitions and the others can reach their lower bound.
    """
    pieces = pieces.sort_by("row_no")
    lengths, bins = pieces["length"].to_numpy(), factorize(
        pieces["sequence_id"].to_numpy()
    )
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    repacked_bins = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(repacked_bins)) <= len(np.unique(bins[underfilled])):
        bins[underfilled] = repacked_bins + len(bins)
        bins = factorize(bins)

    partitions = np.unique(pieces["partition"].to_numpy())
    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    partition_idx = np.empty(len(fullest_first), np.int64)
    partition_idx[fullest_first] = (
        lengths_to_bounds(np.bincount(bins)[fullest_first])[:-1]
        * len(partitions)
        // len(bins)
    )
    assignments = [
        (partition_idx[bins] == idx, int(partitions[idx]))
        for idx in np.unique(partition_idx)
    ]
    return pa.concat_tables(
        _build_placement_table(
            pieces.filter(mask), factorize(bins[mask]), partition, capacity
        )
        for mask, partition in assignments
    )


def _build_placement_table(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Build the placement table for one partition's pieces. ``bins`` must be numbered from 0."""
    lengths = pieces["length"].to_numpy()
    order = np.argsort(bins, kind="stable")
    starts = lengths_to_bounds(lengths[order])[:-1]
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    constants = (partition, bins.max() + 1, bin_count_lower_bound(lengths, capacity))
    placement = [
        partition << 32 | bins,
        offsets,
        *(np.full(len(bins), value, np.int64) for value in constants),
    ]
    return pa.table(
        [pieces["row_no"], pieces["length"], *placement],
        ["row_no", "length", *PLACEMENT_COLUMNS],
    )
