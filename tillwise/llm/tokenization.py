"""Byte-level BPE encoding from a ``tokenizers`` file, with per-word caching.

Texts are split into roughly word-sized chunks at boundaries that no token can span. Each task encodes a distinct
chunk once and assembles the documents from the cached results with Arrow.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, so Spark can copy, hash and
join them without processing individual ids.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    to_binary_array,
    concat_per_item,
    flatten_bytes,
    python_values,
)

ID_BYTES = 4

# Larger slices have proportionally fewer distinct chunks.
ENCODE_SLICE_BYTES = 1 << 21

# A task clears its chunk cache when the estimated size exceeds _MEMO_BYTES.
_MEMO_BYTES, _BYTES_PER_ENTRY = 96 << 20, 140

# Pre-tokenizer regex for uncased tokenizers that use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CASED_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# A matching chunk is exactly one BPE word in both the cased and uncased pipelines.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_alphabet() -> str:
    """Return the byte-to-Unicode table: printable non-space bytes map to themselves, the rest to U+0100 onwards."""
    fallbacks = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallbacks))
        for byte in range(256)
    )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, read on the driver and shipped to the executors."""

    content: str
    lower_cases: bool

    @classmethod
    def read(cls, name: str, tokenizer_dir: str | None = None) -> "TokenizerFile":
        """Read ``name`` from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Raises ValueError if unsupported."""
        content = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        config = json.loads(content)
        steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
            config["pre_tokenizer"]
        )
        if steps not in (_UNCASED_STEPS, _CASED_STEPS) or not all(
            map(_is_simple_added_token, config["added_tokens"])
        ):
            raise ValueError(f"{name} splits texts in a way that is not supported")
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise ValueError(f"{name} is not a deterministic BPE model")
        return cls(content, steps == _UNCASED_STEPS)

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _flatten_steps(step: dict | None) -> list[dict]:
    return (
        []
        if step is None
        else step.get("normalizers") or step.get("pretokenizers") or [step]
    )


def _is_simple_added_token(token: dict) -> bool:
    """Return whether an added token matches literally and only within a single chunk that is not a plain word."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(re.fullmatch(r"[<\[][^\s.,]+", token["content"])) and not any(
        map(token.get, options)
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into chunks, returning the flattened chunks and each text's bounds within them.

    A token either is all whitespace or has it only as a prefix, and never mixes letters and punctuation. It is
    therefore safe to split between a visible ASCII character and whitespace, before a space preceding such a
    character, after a single newline, and between a letter and a comma or full stop.
    """
    data, text_bounds = flatten_bytes(texts)
    is_visible = (data > 32) & (data < 127)
    is_space = data == 32
    is_letter = (data | 32) - np.uint8(97) < 26
    is_punct = (data == 44) | (data == 46)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (is_space | (data == 10))[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 10) & is_visible[2:]
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_bounds).view(pa.large_string()), np.searchsorted(
        chunk_bounds, text_bounds
    )


class ChunkEncoder:
    """Encodes batches of texts within one task, caching the token ids of each chunk.

    ``encode_words`` receives single words mapped to the byte alphabet; ``encode_chunks`` receives the rest unchanged.
    """

    def __init__(
        self,
        lowercase: bool,
        encode_words: Callable[[list[str]], list[bytes]],
        encode_chunks: Callable[[list[str]], list[bytes]],
    ):
        self._lower_cases = lowercase
        self._alphabet = "\0" + byte_alphabet()[1:]
        self._encode_words = encode_words
        self._encode_chunks = encode_chunks
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.LargeBinaryArray:
        if self._known_bytes > _MEMO_BYTES:
            self._known, self._known_bytes = {}, 0
        chunks, bounds = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct_chunks = python_values(encoded.dictionary)
        cache_misses = list(filterfalse(self._known.__contains__, distinct_chunks))
        if words := list(filter(_PLAIN_WORD.fullmatch, cache_misses)):
            self._remember(words, self._encode_words(self._spell(words)))
        if remaining_chunks := list(
            filterfalse(self._known.__contains__, cache_misses)
        ):
            self._remember(remaining_chunks, self._encode_chunks(remaining_chunks))
        ids = pa.array(
            list(map(self._known.__getitem__, distinct_chunks)), pa.large_binary()
        )
        return concat_per_item(ids.take(encoded.indices), bounds)

    def _spell(self, words: list[str]) -> list[str]:
        joined = "\0".join(words)
        if self._lower_cases:
            joined = joined.lower().replace(" ", "")
        return joined.encode().decode("latin-1").translate(self._alphabet).split("\0")

    def _remember(self, chunks: list[str], ids: list[bytes]) -> None:
        self._known.update(zip(chunks, ids, strict=True))
        self._known_bytes += (
            sum(map(len, chunks)) + sum(map(len, ids)) + _BYTES_PER_ENTRY * len(chunks)
        )


def make_library_encoder(tokenizer_file: TokenizerFile) -> ChunkEncoder:
    """Create an encoder backed by the ``tokenizers`` library. It adds no special tokens."""
    tokenizer = tokenizer_file.load()
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> list[bytes]:
        return [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in words
        ]

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [
            array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
            for chunk in chunks
        ]

    return ChunkEncoder(tokenizer_file.lower_cases, encode_words, encode_chunks)


def append_end_id(encoded: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each encoded text and return the flattened token ids and per-text bounds."""
    data, byte_bounds = flatten_bytes(encoded)
    bounds = byte_bounds // ID_BYTES
    return np.insert(data.view("<u4"), bounds[1:], end_id), bounds + np.arange(
        len(bounds)
    )
