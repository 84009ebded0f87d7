"""Tests for full-table queries on a sample corpus against SQL, libraries and held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    get_tokenizer_path,
)
from milepost.operators.frames import create_literal_df
from tests.llm.support import exact_neighbours
from tests.support.rows import values


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pd.read_parquet(folder / "documents.parquet").set_index("doc_id").sort_index()
    )


@pytest.fixture(scope="module")
def word_ids(docs):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return [reference.encode(text, add_special_tokens=False).ids for text in docs.text]


@pytest.fixture
def run(spark, folder, docs):
    def run_query(query):
        result = (
            query(spark, str(folder))
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert result.index.equals(docs.index)
        return result

    return run_query


def little_endian(ids):
    return np.array(ids, "<u4").tobytes()


def assign_folds(docs, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in docs.index]
    )


def test_contamination_matches_reference_sql(run, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = (
            connection.sql(queries.BENCHMARK_CONTAMINATION_SQL)
            .order("doc_id")
            .fetchall()
        )
    result = run(queries.benchmark_contamination)
    assert result.contaminated.any() and list(result.itertuples(name=None)) == expected


def test_packed_token_files_match_library_ids(run, word_ids):
    result = run(queries.packed_token_files)
    sizes = np.array([len(ids) + 1 for ids in word_ids])
    assert list(result.ids_crc32) == [
        zlib.crc32(little_endian([*ids, 1])) for ids in word_ids
    ]
    assert list(result.n_tokens) == list(sizes) and list(result.start) == list(
        sizes.cumsum() - sizes
    )


def test_token_counts_match_library(run, docs, word_ids):
    result = run(queries.token_counts)
    assert list(result.n_tokens) == list(map(len, word_ids))
    assert list(result.n_bytes) == [len(text.encode()) for text in docs.text]
    assert result.over_limit.equals(result.n_tokens > 2048)
    assert result.over_limit.equals(result.fitting_chars < docs.text.str.len())


def test_sentencepiece_round_trip_matches_library(run, docs):
    reference = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded = reference.encode(list(docs.text), add_bos=True, add_eos=True)
    assert list(run(queries.piece_round_trip).itertuples(index=False, name=None)) == [
        (
            len(ids),
            sha256(little_endian(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(encoded, reference.decode(encoded))
    ]


def test_language_id_meets_accuracy_target_on_held_out_data(run, docs):
    result = run(queries.document_languages)
    assert list(result.held_out) == list(assign_folds(docs, 5) == 0)
    assert (result.lang_pred == docs.lang)[result.held_out].mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_toxicity_classifier_meets_f1_target_on_held_out_data(run, docs, folder):
    result = run(queries.toxicity_scores)
    assert list(result.held_out) == list(assign_folds(docs, 4) == 2)
    labelled = pd.read_parquet(folder / "labels.parquet").join(result, on="doc_id")
    held_out = labelled[labelled.held_out]
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        2 * true_positives / (held_out.toxic.sum() + held_out.predicted.sum()) >= 0.75
    )


def test_shard_sizes_are_balanced_within_one_document(run, docs):
    result = run(queries.byte_balanced_shards)
    assert list(result.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    sizes = result.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 16 and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )
    assert list(result.slot) == list(
        result.groupby("shard").slot.rank(method="first") - 1
    )


def test_neighbours_meet_recall_target(spark, folder):
    embeddings = pd.read_parquet(folder / "embeddings.parquet").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding)
    expected = exact_neighbours(vectors.astype(float), range(0, len(vectors), 50))
    actual = queries.embedding_neighbours(spark, str(folder)).collect()
    assert len(actual) == len(expected)
    assert np.mean([(row.query_id, row.vec_id) in expected for row in actual]) >= 0.9


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.near_duplicates, "class_id", None),
        (queries.benchmark_contamination, "items_sha256", sha256(b"").hexdigest()),
        (queries.packed_token_files, "n_tokens", 1),
        (queries.document_languages, "lang_pred", "und"),
        (queries.toxicity_scores, "predicted", 0),
        (queries.piece_round_trip, "n_tokens", 2),
        (queries.byte_balanced_shards, "size", 1),
        (queries.token_counts, "n_tokens", 0),
    ],
)
def test_queries_handle_all_null_rows(spark, tmp_path, query, column, expected):
    schema = "doc_id long, item_id long, text string, lang string, toxic int"
    null_table = create_literal_df(spark, [[None] * 5] * 2, schema).toArrow()
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(null_table, tmp_path / f"{name}.parquet")
    assert (
        values(query(spark, str(tmp_path)), "doc_id", column) == [(None, expected)] * 2
    )
