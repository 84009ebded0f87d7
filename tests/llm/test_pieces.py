"""Tests for cached per-word encoding against the sentencepiece library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm.chunks import ChunkCache
from milepost.llm.corpus import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from milepost.llm.pieces import (
    SentencePieceModel,
    with_decoded_text,
    with_sentencepiece_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    collect_sorted_by_id,
    make_documents,
    hypothesis_settings,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import values


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceModel(Path(model_file).read_bytes())


@hypothesis_settings
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(model, texts):
    ids, offsets = ChunkCache(model.segment).join(*model.marked_words(pa.array(texts)))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == model.processor.encode(texts)


@pytest.mark.parametrize("table_bytes", [0, 2000, 1 << 20])
def test_encoding_matches_library_for_any_lookup_table_size(
    spark, model, model_file, table_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        "x" * 30_000,
        " " * 41 + "deep",
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    encoded_rows = collect_sorted_by_id(
        with_sentencepiece_ids(
            docs_df, model_file, decoded=True, table_bytes=table_bytes
        )
    )
    expected = model.processor.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert [
        (row.ids, row.n_tokens, row.decoded, row["a.b"]) for row in encoded_rows
    ] == [(ids, len(ids), model.processor.decode(ids), "a.b") for ids in expected]


def test_stored_ids_decode_to_original_text(spark, model_file):
    texts = ["", " Héllo  wörld\n😀 ", "lost"]
    encoded_df = with_sentencepiece_ids(
        make_documents(spark, texts), model_file, framed=False
    )
    stored_df = encoded_df.select(
        "doc_id", F.when(F.col("doc_id") < 2, F.col("ids")).alias("ids")
    )
    assert values(with_decoded_text(stored_df, model_file), "decoded") == [
        None,
        *texts[:2],
    ]


def test_empty_input_returns_empty_output(spark, model_file):
    assert with_sentencepiece_ids(make_documents(spark, []), model_file).isEmpty()
