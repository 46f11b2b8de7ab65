"""Test every operator and pipeline stage with empty input, nulls, duplicate rows and conflicting column names."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    collect_rows,
    with_conflicting_columns,
)
from tillwise.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    licenses,
    quality_classifier,
    quality_rules,
    queries,
)
from tillwise.llm.packing import chunk_documents, pack_pieces
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.token_records import read_token_records, write_token_records
from tillwise.llm.tokenization import TokenizerFile
from tillwise.sources.scratch import new_scratch_dir

CLEAN = [generate_prose(seed, 120) for seed in range(20)]
TEXTS = [*CLEAN, *EDGE_CASE_TEXTS, CLEAN[0], CLEAN[0], generate_prose(99, 120), None]
IDS = [*range(len(TEXTS) - 4), 0, 0, None, None]
N_ROWS, N_IDS = len(IDS), len(set(IDS) - {None})


def written_and_read(docs):
    records_dir = new_scratch_dir(docs.sparkSession, "records")
    write_token_records(docs, records_dir, TokenizerFile.read(queries.BYTE_TOKENIZER))
    return read_token_records(docs.sparkSession, records_dir)


def to_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )


def to_vectors(docs):
    return docs.selectExpr(
        "*", "doc_id AS vec_id", "array(n_chars) AS embedding", "1 AS label"
    )


OPERATORS = {
    "quality_rules": (quality_rules.judge_documents, N_ROWS),
    "bpe": (
        lambda docs: bpe.encode_and_decode(
            docs, TokenizerFile.read(queries.WORD_TOKENIZER)
        ),
        N_ROWS,
    ),
    "quality_classifier": (quality_classifier.score_documents, N_ROWS),
    "licenses": (licenses.scan_licenses, N_ROWS),
    "simhash": (near_duplicate_groups, N_IDS),
    "repeated_passages": (remove_repeated_passages, N_ROWS),
    "embeddings": (
        lambda docs: embedding_dedup.group_embeddings(to_vectors(docs)),
        N_IDS,
    ),
    "token_records": (written_and_read, N_ROWS),
    "packing": (
        lambda docs: pack_pieces(
            chunk_documents(docs, TokenizerFile.read(queries.WORD_TOKENIZER))
        ),
        N_ROWS,
    ),
    "html": (lambda docs: html_extraction.extract_main_text(to_pages(docs)), N_ROWS),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    groups = [
        ("en" if i % 5 else None, "//web" if i % 7 else None) for i in range(N_ROWS)
    ]
    docs = make_documents(spark, TEXTS, IDS, groups).withColumn(
        "n_chars", F.nullif("n_chars", F.lit(0))
    )
    # Inject a synthetic text that is not valid UTF-8.
    corrupted_text = F.when(
        F.col("text") == "one", F.expr("cast(x'6fff6ec3' AS string)")
    ).otherwise(F.col("text"))
    return with_conflicting_columns(docs.withColumn("text", corrupted_text)).coalesce(2)


@pytest.fixture(scope="module")
def results(spark, odd_docs, pool):
    def run_and_collect(transform, docs):
        result = transform(docs)
        sanitised = (
            result.withColumn("text", F.make_valid_utf8("text"))
            if "text" in result.columns
            else result
        )
        return result.columns, collect_rows(sanitised)

    transforms = {name: fn for name, (fn, _) in OPERATORS.items()}
    transforms |= {
        f"stage {name}": partial(fn, spark, sf_dir="") for name, fn in STAGES
    }
    inputs = (odd_docs, with_conflicting_columns(make_documents(spark, [])))
    return {
        name: [pool.submit(run_and_collect, fn, docs) for docs in inputs]
        for name, fn in transforms.items()
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_row_per_input_row_or_id(results, name):
    (columns, rows), empty_result = (future.result() for future in results[name])
    assert empty_result == (columns, [])
    assert len(rows) == OPERATORS[name][1]
    assert len(set(columns)) == len(columns) and not any(
        "extra" in row.values() for row in rows
    )


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stages_preserve_clean_documents_and_input_columns(results, odd_docs, name):
    (columns, rows), empty_result = (
        future.result() for future in results[f"stage {name}"]
    )
    assert empty_result == (columns, [])
    assert {row["doc_id"] for row in rows} >= {*range(len(CLEAN)), None}
    if name != STAGES[-1][0]:
        assert columns == odd_docs.columns
        assert {row["text"] for row in rows} >= set(CLEAN) and all(
            row["kept"] == "extra" for row in rows
        )
