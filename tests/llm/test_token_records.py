import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    crc32c_by_bits,
    make_documents,
    generate_prose,
    collect_rows,
    read_parquet_rows,
)
from tillwise.llm import queries
from tillwise.llm.token_records import (
    CorruptRecordError,
    encode_records,
    read_token_records,
    decode_records,
    write_token_records,
)
from tillwise.llm.tokenization import TokenizerFile

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(seed, 20) for seed in range(60)),
    generate_prose(0, 40_000),
]


@pytest.fixture(scope="module")
def file():
    return TokenizerFile.read(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def folder(spark, file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "with space"
    write_token_records(
        make_documents(spark, TEXTS).repartition(3), str(output_dir), file
    )
    return output_dir


def reference_token_ids(file: TokenizerFile, texts) -> list[list[int]]:
    encodings = file.load().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def test_shards_contain_framed_records_in_order(file, folder):
    def masked_crc32c(data: bytes) -> int:
        bits = f"{crc32c_by_bits(data):032b}"
        return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32

    data, actual = (
        b"".join(path.read_bytes() for path in sorted((folder / "records").iterdir())),
        [],
    )
    while data:
        length, length_checksum = struct.unpack_from("<QI", data)
        payload, payload_checksum = struct.unpack_from(f"<{length}sI", data, 12)
        assert (length_checksum, payload_checksum) == (
            masked_crc32c(data[:8]),
            masked_crc32c(payload),
        )
        actual.append(np.frombuffer(payload, "<u2").tolist())
        data = data[length + 16 :]
    assert actual == reference_token_ids(file, TEXTS)


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(
    scaled_out, file, folder
):
    seeds = (None, 1, 1, 2)
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        collect_rows(read_token_records(scaled_out, str(folder), seed))
        for seed in seeds
    )
    assert [
        np.frombuffer(row["token_ids"], "<u4").tolist() for row in unshuffled
    ] == reference_token_ids(file, TEXTS)
    assert unshuffled != shuffled == same_seed_rows != other_seed_rows
    assert sorted(shuffled, key=lambda row: row["start"]) == unshuffled


def test_query_reports_record_metadata_across_multiple_shards(spark, file, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted(
        read_parquet_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    all_token_ids = reference_token_ids(file, [row["text"] for row in rows])
    actual = collect_by_id(queries.token_records(session, small_dir))
    for row, token_ids, start in zip(
        rows, all_token_ids, accumulate(map(len, all_token_ids), initial=0)
    ):
        expected = {
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": zlib.crc32(np.array(token_ids, "<u4")),
        }
        assert actual[row["doc_id"]] == {"doc_id": row["doc_id"]} | expected


def test_decode_detects_corruption_or_truncation_at_any_byte():
    valid_record, record = encode_records([b"", b"\1\2\3\4"])
    assert decode_records([valid_record, record]) == [b"", b"\1\2\3\4"]
    for offset in range(len(record)):
        for corrupt_record in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_records([valid_record, corrupt_record])


def test_read_ignores_orphan_files_and_fails_on_corrupt_shard(spark, file, tmp_path):
    write_token_records(
        make_documents(spark, ["b", "a", "a"], ids=[None, 7, 7]),
        str(tmp_path),
        file,
        end_id=70_000,
    )
    shard = min((tmp_path / "records").iterdir())
    # Simulate a partial file left by a lost executor, then a truncated shard.
    shard.with_name(shard.name.replace(".bin", "0.bin")).write_bytes(b"half a record")
    actual = collect_rows(read_token_records(spark, str(tmp_path)))
    assert [(row["doc_id"], row["start"]) for row in actual] == [
        (7, 0),
        (7, 2),
        (None, 4),
    ]
    assert {np.frombuffer(row["token_ids"], "<u4")[-1] for row in actual} == {70_000}

    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged or cut short"):
        read_token_records(spark, str(tmp_path)).collect()
