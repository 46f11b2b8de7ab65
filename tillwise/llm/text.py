"""Vectorised UDF helpers for text columns, and batch word tokenisation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwise.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    count_per_item,
    flatten_bytes,
    parent_indices,
    factorize_pairs,
    python_values,
    slice_by_size,
)

# Bytes of text a task processes at a time, regardless of Spark's batch size. A single longer text is not split.
SLICE_BYTES = 1 << 19

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def text_or_empty(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with an empty string and invalid byte sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(flatten_bytes(values)[1], max_bytes)


def map_slices(
    column: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: DataType | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Map a string or binary column slice by slice, using a function that ``mapper_factory`` creates once per task.

    The UDF is marked nondeterministic only to stop Catalyst from duplicating it in downstream filters.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or mapper_factory()
            for row_slice in iter_slices(batch, max_bytes):
                yield mapper(batch[row_slice])

    return F.arrow_udf(map_batches, return_type).asNondeterministic()(column)


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_values)] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


class TokenizedBatch:
    """A batch of texts split into words, where a word is a maximal run of non-separator bytes.

    ``starts`` and ``ends`` are word offsets into ``data``. Text ``i`` begins at byte ``text_bounds[i]`` and at word
    ``bounds[i]``. ``codes`` holds each word's index in ``vocabulary``, the batch's distinct words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = ~is_any_of(self.data, separators)
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        mid_word = prev_in_word & next_in_word
        mid_word[self.text_bounds] = False
        self.starts = np.flatnonzero(next_in_word ^ mid_word)
        self.ends = np.flatnonzero(prev_in_word ^ mid_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = parent_indices(self.bounds)
        encoded = to_binary_array(
            self.data[in_word], lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        return count_per_item(mask, self.bounds)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        return count_per_item(is_any_of(self.data, byte_values), self.text_bounds)

    def characters(self) -> np.ndarray:
        """Count the code points in each text, excluding separators."""
        word_bytes = np.diff(lengths_to_bounds(self.ends - self.starts)[self.bounds])
        return word_bytes - count_per_item(self.data >> 6 == 2, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, python_values(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs at least twice in the same text."""
        n_windows = max(len(self) - ngram_size + 1, 0)
        ngram_ids = self.text_of[:n_windows]
        for offset in range(ngram_size):
            ngram_ids = factorize_pairs(
                ngram_ids, self.codes[offset : offset + n_windows]
            )
        within_text = self.text_of[:n_windows] == self.text_of[ngram_size - 1 :]
        repeated = within_text & (np.bincount(ngram_ids, within_text)[ngram_ids] > 1)
        covered = np.zeros(len(self), bool)
        for offset in range(ngram_size):
            covered[offset : offset + n_windows] |= repeated
        return covered
