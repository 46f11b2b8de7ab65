import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.bpe import BytePairCodec
from tillwise.llm.tokenization import TokenizerFile, make_library_encoder

FRAGMENTS = st.sampled_from(
    [*" \n\t\r.,'aAsé1\u00a0\u0301\u2003", "  ", "'ll", "<|endoftext|>", "the", "ing"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def file(request):
    return TokenizerFile.read(request.param)


@pytest.fixture(scope="module")
def check(file):
    """Return a function asserting that both encoders and the decoder match the library's output on whole texts."""
    tokenizer = file.load()
    codec = BytePairCodec(file)
    encoders = (codec.encoder(), make_library_encoder(file))

    def assert_matches_library(texts: list[str | None]) -> None:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        for encode in encoders:
            encoded = encode(pa.array(texts, pa.string()))
            assert [
                np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
            ] == expected
        assert codec.decode_batch(encoded).to_pylist() == tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )

    return assert_matches_library


def test_edge_case_and_long_texts_match_library(check):
    long_word = "".join(random.Random(1).choices("abcdeéthn", k=30_000))
    check(
        [*EDGE_CASE_TEXTS, generate_prose(1, 30_000), long_word, "a" * 5001, "!" * 777]
    )
    check([])


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_arbitrary_texts_match_library(check, texts):
    check(texts)


def test_concatenated_vocabulary_tokens_match_library(check, file):
    rng, tokenizer = random.Random(2), file.load()
    subwords = [
        token.removesuffix("</w>").lstrip("Ġ")
        for token in sorted(tokenizer.get_vocab())
    ]
    check(
        [
            " ".join(
                "".join(rng.choices(subwords, k=rng.randint(1, 3)))
                for _ in range(20_000)
            )
        ]
    )


def test_decoding_random_ids_matches_library(file):
    ids = np.random.default_rng(3).integers(0, 50_500, (200, 12)).astype("<u4")
    ids[::2, ::2] %= 256
    decoded = BytePairCodec(file).decode_batch(pa.array([row.tobytes() for row in ids]))
    assert decoded.to_pylist() == file.load().decode_batch(
        ids.tolist(), skip_special_tokens=False
    )


def test_column_round_trip_is_lossless(spark):
    codec = BytePairCodec(TokenizerFile.read(queries.BYTE_TOKENIZER))
    encoded = (
        make_documents(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .select("doc_id", codec.encode(F.col("text")).alias("ids"))
    )
    actual = collect_by_id(
        encoded.select("doc_id", codec.decode(F.col("ids")).alias("text"))
    )
    assert [actual[i]["text"] for i in range(len(EDGE_CASE_TEXTS))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_query_digests_match_library(spark, small_dir):
    actual = collect_by_id(queries.bpe_round_trip(spark, small_dir))
    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    for row in read_parquet_rows(small_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert actual[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }


def test_rejects_unsupported_normalizer(file, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(file.content) | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        TokenizerFile.read("other.json", str(tmp_path))
