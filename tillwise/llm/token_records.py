"""Write tokenised documents as length-delimited binary records, and read them in order or shuffled.

Directory layout::

    records/shard-<number>-<attempt>.bin   concatenated records for a range of documents
    index/                                 Parquet: doc_id, shard, offset, n_tokens and start_in_shard of each record
    shards/                                Parquet: shard, id_bytes, n_records, n_tokens and first_token of each file

Records use TFRecord framing (little-endian)::

    uint64 length | uint32 masked CRC-32C of the length | length bytes of ids | uint32 masked CRC-32C of the ids

Token ids are uint16 if the vocabulary fits, otherwise uint32. Each task attempt writes its own file, and readers only
open files whose index rows Spark committed, so writes are safe under executor loss and speculative execution.
``shards`` is written last and serves as the completion marker. Tasks access the directory through ``pyarrow.fs``.
"""

import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    python_values,
    slice_by_size,
)
from tillwise.llm.checksums import crc32c
from tillwise.llm.joins import lookup_join
from tillwise.llm.text import iter_slices, text_or_empty
from tillwise.llm.tokenization import (
    ENCODE_SLICE_BYTES,
    ID_BYTES,
    TokenizerFile,
    make_library_encoder,
    append_end_id,
)
from tillwise.settings import shuffle_partitions
from tillwise.sources.filesystem import join_path, qualify_path

INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, n_tokens long, start_in_shard long"
)
HEADER_BYTES, FOOTER_BYTES = 12, 4

# Standard CRC masking constant. Masking keeps the checksum effective on data that embeds its own CRC.
_MASK_OFFSET = 0xA282EAD8
_READ_BYTES = 1 << 22


class CorruptRecordError(ValueError):
    """A record's length or checksums do not match its content."""


def masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Return the masked CRC-32C of each message: the checksum rotated right by 15 bits, plus a constant."""
    checksums = crc32c(messages)
    return [
        struct.pack("<I", masked)
        for masked in ((checksums >> 15 | checksums << 17) + _MASK_OFFSET).tolist()
    ]


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths, masked_checksums(lengths), payloads, masked_checksums(payloads)
            ),
        )
    )


def decode_records(records: Sequence[bytes]) -> list[bytes]:
    payloads = [record[HEADER_BYTES:-FOOTER_BYTES] for record in records]
    if encode_records(payloads) != list(records):
        raise CorruptRecordError("A record is damaged or cut short")
    return payloads


def write_token_records(
    docs: DataFrame, output_dir: str, tokenizer_file: TokenizerFile, end_id: int = 0
) -> None:
    """Write one record per document (its token ids, then ``end_id``) to a new directory, sorted by ``doc_id``.

    Produces roughly one shard per shuffle partition. Null and empty texts encode to just ``end_id``. Rows with
    duplicate ids are all written, ordered by text hash, and null ids sort last. Empty input produces an empty
    index. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    records_uri = qualify_path(spark, join_path(output_dir, "records"))
    id_bytes = (
        2 if max(end_id, *tokenizer_file.load().get_vocab().values()) < 1 << 16 else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _write_shard(
                chain([first_batch], batches),
                records_uri,
                tokenizer_file,
                end_id,
                id_bytes,
            )

    text_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    order = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    index = (
        text_df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
    index.write.parquet(join_path(output_dir, "index"))

    totals = (
        F.lit(id_bytes).alias("id_bytes"),
        F.count("*").alias("n_records"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = _read_index(spark, output_dir).groupBy("shard").agg(*totals)
    shards.withColumn("first_token", first_token).write.parquet(
        join_path(output_dir, "shards")
    )


def read_token_records(
    spark: SparkSession, input_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``shuffle_seed`` is set, records are returned in pseudo-random order. Only the index rows are shuffled; the
    records are then fetched by offset. A corrupt record fails the read.
    """
    records_uri = qualify_path(spark, join_path(input_dir, "records"))
    shards = spark.read.parquet(join_path(input_dir, "shards")).select(
        "shard", "id_bytes", "first_token"
    )
    index = lookup_join(_read_index(spark, input_dir), shards, ["shard"], "offset")
    index = index.withColumn("start", F.col("first_token") + F.col("start_in_shard"))
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(records_uri)
        for batch in batches:
            for row_slice in slice_by_size(
                lengths_to_bounds(_record_sizes(batch)), _READ_BYTES
            ):
                yield _fetch_records(filesystem, path, batch[row_slice])

    # Set the partition count explicitly: index rows are much smaller than their records, so AQE would over-coalesce.
    sorted_index = index.repartitionByRange(
        shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(join_path(dataset_dir, "index"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    records_uri: str,
    tokenizer_file: TokenizerFile,
    end_id: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a single shard file and yield their index rows."""
    filesystem, path = _resolve_filesystem(records_uri)
    filesystem.create_dir(path)
    shard_name = (
        f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    )
    encode = make_library_encoder(tokenizer_file)
    bytes_written = 0
    tokens_written = 0
    with filesystem.open_output_stream(f"{path}/{shard_name}") as stream:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], ENCODE_SLICE_BYTES)
        ):
            ids, bounds = append_end_id(encode(docs["text"]), end_id)
            ids = ids.astype(f"<u{id_bytes}")
            records = encode_records(
                [ids[start:stop].tobytes() for start, stop in pairwise(bounds)]
            )
            stream.write(b"".join(records))
            offsets, starts = (
                bytes_written + lengths_to_bounds(list(map(len, records))),
                tokens_written + bounds,
            )
            bytes_written, tokens_written = offsets[-1], starts[-1]
            columns = [
                docs["doc_id"],
                pa.repeat(shard_name, len(docs)),
                offsets[:-1],
                np.diff(starts),
                starts[:-1],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "shard", "offset", "n_tokens", "start_in_shard"]
            )


def _record_sizes(index: pa.RecordBatch) -> np.ndarray:
    return (
        HEADER_BYTES
        + index["n_tokens"].to_numpy() * index["id_bytes"].to_numpy()
        + FOOTER_BYTES
    )


def _fetch_records(
    filesystem: FileSystem, path: str, index: pa.RecordBatch
) -> pa.RecordBatch:
    """Fetch records in ``index`` order, opening each shard once and coalescing adjacent reads."""
    names = python_values(index["shard"])
    offsets = index["offset"].to_numpy()
    sizes = _record_sizes(index)
    id_bytes = index["id_bytes"].to_numpy()
    records = [None] * len(index)
    for name, rows in groupby(
        sorted(range(len(index)), key=lambda row: (names[row], offsets[row])),
        names.__getitem__,
    ):
        rows = np.fromiter(rows, np.int64)
        with filesystem.open_input_file(f"{path}/{name}") as shard:
            for adjacent_rows in np.split(
                rows, np.flatnonzero(np.diff(offsets[rows]) != sizes[rows[:-1]]) + 1
            ):
                data = shard.read_at(
                    int(sizes[adjacent_rows].sum()), int(offsets[adjacent_rows[0]])
                )
                for row, (start, stop) in zip(
                    adjacent_rows,
                    pairwise(lengths_to_bounds(sizes[adjacent_rows])),
                    strict=True,
                ):
                    records[row] = data[start:stop]
    ids = [
        np.frombuffer(payload, f"<u{width}")
        for payload, width in zip(decode_records(records), id_bytes, strict=True)
    ]
    bounds = lengths_to_bounds(list(map(len, ids)))
    token_ids = to_binary_array(
        np.concatenate(ids, dtype="<u4"), bounds * ID_BYTES
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": index["doc_id"],
            "start": index["start"],
            "n_tokens": np.diff(bounds),
            "token_ids": token_ids,
        }
    )
