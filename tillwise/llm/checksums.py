"""Vectorised CRC-32C over a batch of messages.

A CRC is linear: it is the XOR of each four-byte word's contribution, advanced over the bytes that follow it.
Table lookups therefore reduce every block of every message to one word, and the reduction repeats until each
message is a single word. Leading zeros have no effect, so messages can be left-padded to whole blocks.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from tillwise.llm.arrays import lengths_to_bounds

# The Castagnoli polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = 0x82F63B78
_WORD_BYTES, _BLOCK_WORDS = 4, 16
_BLOCK_BYTES = _WORD_BYTES * _BLOCK_WORDS


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the unsigned 32-bit checksum of each message, or 0 for an empty message."""
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    data, sizes, word_span = (
        np.frombuffer(b"".join(messages), np.uint8),
        lengths,
        _WORD_BYTES,
    )
    while (sizes != _WORD_BYTES).any():
        n_blocks = np.maximum(-(-sizes // _BLOCK_BYTES), 1)
        padded = np.insert(
            data,
            np.repeat(lengths_to_bounds(sizes)[:-1], n_blocks * _BLOCK_BYTES - sizes),
            0,
        )
        tables = np.vstack(
            [
                _build_shift_tables(word_span * n_trailing)
                for n_trailing in reversed(range(_BLOCK_WORDS))
            ]
        )
        data, sizes, word_span = (
            _xor_table_lookups(tables, padded).view(np.uint8),
            n_blocks * _WORD_BYTES,
            word_span * _BLOCK_WORDS,
        )
    return ~(
        _xor_table_lookups(_build_shift_tables(_WORD_BYTES), data)
        ^ _shifted_initial_state(lengths)
    )


def _shifted_initial_state(lengths: np.ndarray) -> np.ndarray:
    """Advance the initial all-ones CRC register by each given number of zero bytes."""
    register = np.full(len(lengths), 0xFFFFFFFF, "<u4")
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        register = np.where(
            lengths >> bit & 1,
            _xor_table_lookups(_build_shift_tables(1 << bit), register),
            register,
        )
    return register


def _xor_table_lookups(tables: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Reduce every ``len(tables)`` bytes of ``data`` to one word by XOR-ing each byte's entry in its lookup table."""
    columns = data.view(np.uint8).reshape(-1, len(tables)).T
    words = np.zeros(columns.shape[1], "<u4")
    for table, column in zip(tables, columns, strict=True):
        words ^= table.take(column)
    return words


@cache
def _build_shift_tables(n_bytes: int) -> np.ndarray:
    """Build lookup tables, one per register byte, that advance the CRC register by ``n_bytes`` zero bytes."""
    if n_bytes > 1:
        return _xor_table_lookups(
            _build_shift_tables(n_bytes // 2),
            _build_shift_tables(n_bytes - n_bytes // 2),
        ).reshape(_WORD_BYTES, 256)
    tables = (np.arange(256) << 8 * np.arange(_WORD_BYTES)[:, None]).astype("<u4")
    for _ in range(8 * n_bytes):
        tables = tables >> 1 ^ (tables & 1) * _POLYNOMIAL
    return tables
