import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    generate_prose,
    collect_rows,
)
from tillwise.llm import queries
from tillwise.llm.tokenization import TokenizerFile
from tillwise.sources.filesystem import list_names
from tillwise.sources.scratch import get_checkpoint_dir, stage_as_parquet

CLEAN = {doc_id: generate_prose(doc_id, 200) for doc_id in range(60)} | {
    60: generate_prose(60, 60_000)
}
PASSAGE = " ".join(CLEAN[3].split()[40:110])

# Synthetic documents with the content each stage should remove, in stage order.
LOW_QUALITY = {
    doc_id: generate_prose(doc_id, 100).replace(" ", "$$$ ")
    for doc_id in range(100, 108)
}
TOO_SHORT = {200: generate_prose(200, 30)}
DUPLICATES = {300: CLEAN[1], 301: CLEAN[2].replace(" ", "\n")}
WITH_REPEATED_PASSAGE = {400: f"{generate_prose(400, 150)} opening {PASSAGE} closing"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | LOW_QUALITY | TOO_SHORT | DUPLICATES | WITH_REPEATED_PASSAGE
    make_documents(spark, list(texts.values()), ids=list(texts)).coalesce(
        2
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    docs_df = queries.read_documents(spark, data_dir)
    for (_, stage_fn), expected_removed in zip(
        corpus_pipeline.STAGES, [LOW_QUALITY, TOO_SHORT, DUPLICATES, {}]
    ):
        before = collect_by_id(docs_df)
        docs_df = stage_as_parquet(stage_fn(spark, docs_df, data_dir))
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert before.keys() - collect_by_id(docs_df).keys() == expected_removed.keys()
    actual = collect_by_id(docs_df)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == CLEAN | {
        400: f"{generate_prose(400, 150)} opening closing"
    }
    assert all(row["n_chars"] == len(row["text"]) for row in actual.values())


def test_pipeline_packs_exactly_the_retained_tokens(spark, data_dir):
    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    packed_tokens = {}
    for piece in sorted(
        collect_rows(corpus_pipeline.run(spark, data_dir)),
        key=lambda piece: piece["piece"],
    ):
        packed_tokens.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_ids"], "<u4").tolist()
        )
    expected_texts = CLEAN | {400: WITH_REPEATED_PASSAGE[400].replace(PASSAGE, "")}
    assert packed_tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_resumes_from_failed_stage_and_cleans_up_temp_files(
    spark, data_dir, tmp_path, monkeypatch
):
    started_stages = []
    checkpoints_before = list_names(spark, get_checkpoint_dir(spark))

    def make_filter_stage(name: str, condition: str) -> tuple:
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            return stage_as_parquet(docs).where(condition)

        return name, run_stage

    first_stage = make_filter_stage("first", "doc_id < 5")
    failing_stage = make_filter_stage(
        "second", "if(doc_id < 3, true, raise_error('stop'))"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_or_resume(spark, data_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id > 2")],
    )
    assert sorted(
        collect_by_id(corpus_pipeline.run_or_resume(spark, data_dir, str(tmp_path)))
    ) == [3, 4]
    assert started_stages == ["first", "second", "second"]
    assert set(list_names(spark, get_checkpoint_dir(spark))) <= set(checkpoints_before)


def test_pipeline_returns_no_pieces_for_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and {"doc_id", "sequence_id", "token_ids"} <= set(
        pieces_df.columns
    )
