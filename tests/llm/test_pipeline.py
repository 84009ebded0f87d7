"""Tests for the corpus pipeline on a synthetic corpus with bad documents for each filter stage."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from milepost.llm.corpus import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from milepost.operators.frames import create_literal_df
from milepost.storage.scratch import materialize
from tests.llm.support import random_text, with_conflicting_columns
from tests.support.rows import values

BENCHMARK_ITEM = random_text("item", 30)
CLEAN = {doc_id: random_text(doc_id, 80) for doc_id in range(100)}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 80)} you worthless idiot"
    for doc_id in range(100, 130)
}
BAD_DOCS_BY_STAGE = {
    "language_id": {
        200: None,
        201: "",
        202: "404 - 500",
        203: "これは日本語で書かれた短い文章です " * 3,
    },
    "toxicity": TOXIC_DOCS,
    "near_dedup": {300: CLEAN[1], 301: f"{CLEAN[2]} and more"},
    "decontamination": {400: f"{random_text(400, 60)} {BENCHMARK_ITEM}"},
    "sentencepiece": {},
}


def write_corpus(spark, folder, docs, labels, items):
    for name, rows, schema in [
        ("documents", docs, "doc_id long, text string, lang string"),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ]:
        df = with_conflicting_columns(create_literal_df(spark, rows, schema))
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_its_expected_documents(spark, tmp_path):
    texts = CLEAN | {500: random_text(500, 60_000), None: random_text(501, 80)}
    texts |= {
        doc_id: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, text in bad_docs.items()
    }
    rows = [
        (doc_id, text, "en" if doc_id in CLEAN else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(125)]
    folder = write_corpus(
        spark, tmp_path, [*rows, rows[0]], labels, [(1, BENCHMARK_ITEM)]
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs_df.columns
    expected_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_ids = expected_ids - set(BAD_DOCS_BY_STAGE[name])
        assert set(values(docs_df, "doc_id")) == expected_ids, name

    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded_rows = values(docs_df, "doc_id", "ids")
    assert len(encoded_rows) == len(expected_ids) and all(
        values(docs_df, "round_trips")
    )
    assert all(
        ids == [1, *reference.encode(texts[doc_id]), 2] for doc_id, ids in encoded_rows
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "some words", None)]], ids=["empty", "unlabelled"]
)
def test_keeps_all_documents_without_training_labels(spark, tmp_path, docs):
    output_path = str(tmp_path / "encoded")
    corpus_pipeline.main([write_corpus(spark, tmp_path, docs, [], []), output_path])
    assert values(spark.read.parquet(output_path), "doc_id", "text", "lang") == docs
