"""Corpus preprocessing pipeline: quality filtering, deduplication, tokenisation and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last return the retained documents with their input
columns. See the underlying operators for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    packing,
    quality_classifier,
    quality_rules,
    queries,
    repeated_passages,
    simhash,
)
from tillwise.llm.tokenization import TokenizerFile
from tillwise.sources.editions import get_latest_snapshot, write_snapshot
from tillwise.sources.filesystem import join_path
from tillwise.sources.scratch import new_scratch_dir, short_lived_scratch


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as prose by a model trained on their heuristic labels. Empty texts are dropped."""
    return quality_classifier.filter_documents(docs)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of at least 50 words that are not statistical outliers for their language and source."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with a null id are retained."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50+ words and recompute ``n_chars``. Drop documents this empties."""
    rewritten = repeated_passages.rewrite_documents(docs, min_words=50)
    return rewritten.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, chunked as needed, with a checksum and position in a 2,048-token sequence.

    An empty text yields only the end token. ``packing.assemble_sequences`` merges the chunks into one row per sequence.
    """
    chunks = packing.chunk_documents(
        docs, TokenizerFile.read(queries.WORD_TOKENIZER), capacity=2048
    )
    return packing.pack_pieces(chunks, capacity=2048).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("quality_rules", drop_outliers),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each output to shared storage."""
    return run_or_resume(spark, sf_dir, new_scratch_dir(spark, "corpus"))


def run_or_resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline, writing each stage's output as Parquet to ``work_dir/<stage name>``.

    Intermediate tables are deleted when their stage ends. Pass the ``work_dir`` of an interrupted run over the same
    documents to resume from the first incomplete stage.
    """
    docs = queries.read_documents(spark, sf_dir)
    resuming = True
    for name, stage_fn in STAGES:
        stage_dir = join_path(work_dir, name)
        snapshot_path = get_latest_snapshot(spark, stage_dir) if resuming else None
        if snapshot_path is None:
            resuming = False
            with short_lived_scratch(spark):
                snapshot_path, _ = write_snapshot(
                    stage_fn(spark, docs, sf_dir), stage_dir
                )
        docs = spark.read.parquet(snapshot_path)
    return docs
