"""Entry points that run each corpus operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``embeddings`` and ``pages`` as ``<name>.parquet``. Token ids and decoded texts are
reported as checksums, so that two runs can be compared without storing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import encode_and_decode
from tillwise.llm.embedding_dedup import group_embeddings
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.packing import chunk_documents, pack_pieces
from tillwise.llm.quality_classifier import score_documents
from tillwise.llm.quality_rules import judge_documents
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.token_records import read_token_records, write_token_records
from tillwise.llm.tokenization import TokenizerFile
from tillwise.sources.filesystem import join_path
from tillwise.sources.scratch import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    return judge_documents(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_documents(spark, data_dir), TokenizerFile.read(WORD_TOKENIZER)
    )
    digests = (
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained only on heuristic weak labels."""
    return score_documents(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, its near-duplicate group, and whether it is the canonical document."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumns(
        {
            "fingerprint": hex_fingerprint,
            "kept": F.col("doc_id") == F.col("component_id"),
        }
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 words or more from each document and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_words=50)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return group_embeddings(
        spark.read.parquet(join_path(data_dir, "embeddings.parquet")), min_cosine=0.93
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and checksum their token ids."""
    output_dir = new_scratch_dir(spark, "token-records")
    write_token_records(
        read_documents(spark, data_dir), output_dir, TokenizerFile.read(BYTE_TOKENIZER)
    )
    return _replace_ids_with_checksum(read_token_records(spark, output_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens and return each chunk's position."""
    chunks = chunk_documents(
        read_documents(spark, data_dir),
        TokenizerFile.read(WORD_TOKENIZER),
        capacity=2048,
    )
    return pack_pieces(_replace_ids_with_checksum(chunks), capacity=2048)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(spark.read.parquet(join_path(data_dir, "pages.parquet")))


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
