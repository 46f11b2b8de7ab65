import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    collect_rows,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    bin_count_lower_bound,
    pack_pieces,
)
from tillwise.llm.tokenization import TokenizerFile
from tillwise.sources.small_tables import create_small_table


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def count_valid_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    partitions = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        partitions[
            piece["partition"], piece["partition_sequences"], piece["partition_bound"]
        ].append(piece)
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    for (_, n_sequences, lower_bound), partition_pieces in partitions.items():
        assert (
            len({piece["sequence_id"] for piece in partition_pieces})
            == n_sequences
            >= lower_bound
        )
        assert lower_bound == bin_count_lower_bound(
            np.array([piece["length"] for piece in partition_pieces]), capacity
        )
    return len(sequences)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_assigns_items_to_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 4, 7, 5]), 10).tolist() == [1, 1, 0, 1]


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(4)
    pieces_df = create_small_table(
        spark,
        [(key, rng.randint(10, 70)) for key in range(3000)],
        "key long, length long",
    )
    before, after = (
        collect_rows(pack_pieces(pieces_df, 100, partition_pieces=100, max_exchanges=n))
        for n in (0, 4)
    )
    assert sorted(row["key"] for row in after) == list(range(3000))
    assert count_valid_sequences(after, 100) < count_valid_sequences(before, 100)
    optimal_rows = [
        row for row in before if row["partition_sequences"] == row["partition_bound"]
    ]
    assert optimal_rows and {tuple(row.values()) for row in optimal_rows} <= {
        tuple(row.values()) for row in after
    }


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, small_dir):
    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    expected = []
    for row in read_parquet_rows(small_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append(
                (row["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    actual = collect_rows(queries.packed_sequences(spark, small_dir))
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert count_valid_sequences(actual, 2048) <= actual[0]["partition_bound"] + 1


def test_assembled_sequences_preserve_all_document_tokens(spark):
    tokenizer_file = TokenizerFile.read(queries.WORD_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "a " * 31, "a " * 32, generate_prose(1, 20_000)]
    pieces_df = chunk_documents(
        make_documents(spark, texts).coalesce(2), tokenizer_file, capacity=32
    )
    packed_df = pack_pieces(pieces_df, capacity=32)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    reconstructed = [[] for _ in texts]
    for piece in sorted(collect_rows(packed_df), key=lambda piece: piece["piece"]):
        sequence = sequences[piece["sequence_id"]]
        assert (piece["doc_id"], piece["length"]) in zip(
            sequence["doc_ids"], sequence["lengths"]
        )
        token_ids = np.frombuffer(sequence["token_ids"], "<u4")
        reconstructed[piece["doc_id"]] += token_ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ].tolist()
    encodings = tokenizer_file.load().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert reconstructed == [[*encoding.ids, 0] for encoding in encodings]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(
            create_small_table(spark, [(3,), (length,)], "length long"), capacity=10
        )
