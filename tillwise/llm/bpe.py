"""Byte-pair encoding by one depth-first walk over a trie of the distinct words, and decoding.

Dropping the last token of an encoding leaves the encoding of the shorter text. So the last token of each prefix is
all that needs to be known, and words that share a prefix share that knowledge. At a trie node, the last token is the
one suffix that is a token and would stay apart from the last token of what precedes it.

The ``tokenizers`` library only normalises and splits the chunks that are not plain words. All merging is done here.
"""

import json
import math
import re
from array import array
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.arrays import concat_per_item, flatten_bytes, python_values
from tillwise.llm.text import map_slices, text_or_empty
from tillwise.llm.tokenization import (
    ENCODE_SLICE_BYTES,
    ID_BYTES,
    ChunkEncoder,
    TokenizerFile,
    byte_alphabet,
)

# Where a vocabulary marks word ends, a word's last character is a symbol of its own: this many code points higher.
_WORD_END_SHIFT = 0x400
_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 400_000
_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


class MergeRules:
    """A BPE vocabulary, arranged to tell which token ends a prefix."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        symbols = {char: char for char in byte_alphabet()}
        symbols |= {
            char + self._word_end: self._symbols(char) for char in byte_alphabet()
        }
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or not symbols.keys() <= ids.keys()
        ):
            raise ValueError(
                "Expected a plain BPE model that has a token for every byte"
            )
        spelling = {ids[token]: symbol for token, symbol in symbols.items()}

        self._size = max(ids.values()) + 1
        self._merge_rank: dict[int, int] = {}
        self._origin = [(-1, _NO_TOKEN, _NO_TOKEN)] * self._size
        reachable = set(spelling)
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[parts[0]], ids[parts[1]], ids[parts[0] + parts[1]]
            if token in spelling or left not in spelling or right not in spelling:
                raise ValueError(
                    "Expected every merge to make a new token from earlier ones"
                )
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right)
            ):
                reachable.add(token)
            spelling[token], self._origin[token] = spelling[left] + spelling[right], (
                rank,
                left,
                right,
            )
            self._merge_rank[left * self._size + right] = rank

        tokens = {spelling[token]: token for token in reachable}
        self._token_of_prefix = {
            text[:end]: _NO_TOKEN for text in tokens for end in range(2, len(text))
        } | tokens
        self._apart: dict[int, bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens, written one after the other, are encoded as these two.

        Their merges are undone, the latest first. They stay apart unless the two pieces that meet at the seam at some
        time would have merged before either was used up. Of two equal merges, the left one happens first.
        """
        left_used = right_used = math.inf
        while True:
            rank = self._merge_rank.get(left * self._size + right)
            if rank is not None and rank < left_used and rank <= right_used:
                return False
            left_made, _, left_tail = self._origin[left]
            right_made, right_head, _ = self._origin[right]
            if left_made > right_made:
                left, left_used = left_tail, left_made
            elif right_made >= 0:
                right, right_used = right_head, right_made
            else:
                return True

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of non-empty words in the byte alphabet. To save memory, each first symbol has its own trie."""
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart = {}
        spelled = list(map(self._symbols, words))
        encoded = {}
        for _, branch in groupby(sorted(spelled, key=itemgetter(0)), itemgetter(0)):
            self._walk(_build_trie(branch), encoded)
        return [encoded[word] for word in spelled]

    def _symbols(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._word_end else word
        )

    def _walk(self, trie: dict, encoded: dict[str, bytes]) -> None:
        """Visit each node once, depth first, and put the ids of the words that end there into ``encoded``.

        ``last`` and ``begin`` hold, for each depth of the current path, the last token and the depth at which it
        begins. A node's ``tail`` is its longest suffix with which any token starts; no earlier symbol can matter.
        """
        token_of = self._token_of_prefix
        apart = self._apart
        size = self._size
        last = {}
        begin = {}
        pending = [(1, symbol, child) for symbol, child in trie.items()]
        while pending:
            depth, tail, node = pending.pop()
            while (token := token_of.get(tail)) is None:
                tail = tail[1:]
            start = depth - len(tail)
            while True:
                if token >= 0:
                    if not start:
                        break
                    pair = last[start] * size + token
                    if (fits := apart.get(pair)) is None:
                        fits = apart[pair] = self.stay_apart(last[start], token)
                    if fits:
                        break
                start += 1
                token = token_of.get(tail[start - depth :], _NO_TOKEN)
            last[depth], begin[depth] = token, start

            for symbol, child in node.items():
                if symbol:
                    pending.append((depth + 1, tail + symbol, child))
                else:
                    ids, end = array("I"), depth
                    while end:
                        ids.append(last[end])
                        end = begin[end]
                    encoded[child] = ids[::-1].tobytes()


def _build_trie(words: Iterable[str]) -> dict:
    """Nested dicts by symbol. A node at which a word ends holds that word under the empty key."""
    root: dict = {}
    for word in words:
        node = root
        for symbol in word:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[""] = word
    return root


class BytePairCodec:
    """Encodes and decodes like the ``tokenizers`` library without added special tokens, truncation or padding.

    The string of a special token in a text becomes that token, and is decoded again.
    """

    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content)
        self._lower_cases = file.lower_cases
        self._rules = MergeRules(config["model"])
        self._without_model = json.dumps(
            config | {"model": _EMPTY_MODEL, "added_tokens": []}
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._decoder = config["decoder"] and config["decoder"]["type"]
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {self._decoder} is not supported")

        to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        pieces = {
            token_id: (
                token.translate(to_byte).encode("latin-1")
                if self._decoder
                else f" {token}".encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        pieces |= {
            i: (token if self._decoder else f" {token}").encode()
            for token, i in self._special.items()
        }
        self._pieces = pa.array(
            [pieces.get(i, b"") for i in range(max(pieces) + 2)], pa.large_binary()
        )

    def encoder(self) -> ChunkEncoder:
        """The function that encodes the batches of one task."""
        tokenizer = Tokenizer.from_str(self._without_model)
        normalizer = tokenizer.normalizer
        splitter = tokenizer.pre_tokenizer
        marks = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )

        def split(chunk: str) -> list[str | int]:
            units: list[str | int] = []
            for part in re.split(f"({marks})", chunk):
                if part in self._special:
                    units.append(self._special[part])
                else:
                    normal = (
                        normalizer.normalize_str(part)
                        if normalizer is not None
                        else part
                    )
                    units += [word for word, _ in splitter.pre_tokenize_str(normal)]
            return units

        def encode_chunks(chunks: list[str]) -> list[bytes]:
            units = list(map(split, chunks))
            words = list(
                {unit for chunk in units for unit in chunk if isinstance(unit, str)}
            )
            ids = dict(zip(words, self._rules.encode(words), strict=True))
            ids |= {
                special: special.to_bytes(ID_BYTES, "little")
                for special in self._special.values()
            }
            return [b"".join(map(ids.get, chunk)) for chunk in units]

        return ChunkEncoder(self._lower_cases, self._rules.encode, encode_chunks)

    def decode_batch(self, encoded: pa.Array) -> pa.Array:
        """Texts from ids. Unknown ids are skipped. Without a decoder, tokens are joined by spaces."""
        data, bounds = flatten_bytes(encoded)
        if (bounds % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each")
        known = np.minimum(data.view("<u4"), len(self._pieces) - 1)
        texts = concat_per_item(self._pieces.take(known), bounds // ID_BYTES)
        if self._decoder is None:
            return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in python_values(texts)],
            pa.string(),
        )

    def encode(self, text: Column) -> Column:
        """The ids of a text; none for null."""
        return map_slices(text, self.encoder, "binary", ENCODE_SLICE_BYTES)

    def decode(self, token_ids: Column) -> Column:
        """The text of ids; empty for null."""
        return map_slices(token_ids, lambda: self.decode_batch, "string")


def encode_and_decode(docs: DataFrame, file: TokenizerFile) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_tokens``, ``token_ids`` and the text ``decoded`` from them.

    One pass, without a shuffle. Null and empty texts have no ids and decode to the empty text. Repeated rows and rows
    without an id each get a result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    codec = BytePairCodec(file)

    def start():
        encode = codec.encoder()

        def there_and_back(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [ids, codec.decode_batch(ids)], ["token_ids", "decoded"]
            )

        return there_and_back

    both = map_slices(
        text_or_empty("text"),
        start,
        "token_ids binary, decoded string",
        ENCODE_SLICE_BYTES,
    )
    n_tokens = (F.length("both.token_ids") / ID_BYTES).cast("long")
    return docs.select("doc_id", both.alias("both")).select(
        "doc_id", n_tokens.alias("n_tokens"), "both.*"
    )
