"""Tests for hyperdimensional language profiles, using a NumPy reference and synthetic text."""

import re

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import language
from milepost.llm.language import (
    TextVectorizer,
    filter_by_language,
    train_language_profiles,
    with_language,
)
from milepost.operators.frames import create_literal_df
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support.rows import values

ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden in dem garten"


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("en", ENGLISH),
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "ignored"),
        ("xx", None),
    ]
    return train_language_profiles(
        with_conflicting_columns(make_labelled_df(spark, rows))
    )


def reference_vector(vectorizer, text):
    def encode_char(character):
        return 1 - 2 * np.unpackbits(vectorizer.letter_bits(ord(character))).astype(int)

    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = f" {' '.join(words)} " if words else ""
    trigrams = zip(padded, padded[1:], padded[2:])
    trigram_vectors = (
        np.roll(encode_char(a), 16) * np.roll(encode_char(b), 8) * encode_char(c)
        for a, b, c in trigrams
    )
    return sum(trigram_vectors, np.zeros(vectorizer.dimensions))


@pytest.mark.parametrize("letters_at_once", [5, 1 << 20])
def test_text_vector_is_sum_of_trigram_vectors(monkeypatch, letters_at_once):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", letters_at_once)
    vectorizer = TextVectorizer(256)
    texts = ["", "Abab, abab!", "12 ?", "a", "Größe\0日本語", GERMAN, ""]
    vectors = vectorizer.bundle(pa.array(texts), np.arange(len(texts)), len(texts))
    assert np.array_equal(
        vectors, [reference_vector(vectorizer, text) for text in texts]
    )


def test_normalizes_unicode_even_with_long_run_of_combining_marks():
    # Synthetic input: one letter with 500,000 combining marks in non-canonical order.
    combining_run = " x" + "\u0301\u0338" * 250_000
    texts = pa.array(
        [
            "sch\u00f6n",
            "scho\u0308n",
            f"sch\u00f6n{combining_run}",
            f"scho\u0308n{combining_run}",
        ]
    )
    vectors = TextVectorizer(256).bundle(texts, np.arange(4), 4)
    assert np.array_equal(vectors[::2], vectors[1::2])


def test_every_row_gets_a_language_and_a_score(spark, profiles):
    long_text = f"{GERMAN} " * 100 + f"{ENGLISH} " * 30_000
    texts = [
        None,
        "",
        "12 + 3 😀 ́",
        "Die Freunde spielen!",
        ENGLISH.upper(),
        long_text,
        long_text,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    )
    predictions = collect_sorted_by_id(with_language(docs_df, profiles).drop("text"))
    assert profiles.languages == ("de", "en")
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["de"] + ["en"] * 3
    assert [row.score for row in predictions[:3]] == [0] * 3 and predictions[
        4
    ].score == 1


def test_filter_drops_documents_outside_allowed_languages(spark, profiles):
    texts = [ENGLISH, GERMAN, None, "404", "погода хорошая и дети играют в саду"]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    filtered_df = filter_by_language(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "score") == [(0, "Score"), (1, "Score")]
    assert values(filter_by_language(docs_df, profiles, ["de"]), "doc_id") == [1]


def test_ties_are_broken_alphabetically(spark):
    identical_profiles = train_language_profiles(
        make_labelled_df(spark, [("nn", GERMAN), ("nb", GERMAN)])
    )
    assert values(
        with_language(make_documents(spark, [GERMAN]), identical_profiles), "lang_pred"
    ) == ["nb"]


def test_handles_empty_training_data_or_documents(spark, profiles):
    empty_profiles = train_language_profiles(make_labelled_df(spark, []))
    result_df = with_language(make_documents(spark, [ENGLISH]), empty_profiles)
    assert values(result_df, "lang_pred", "score") == [("und", 0)]
    assert with_language(make_documents(spark, []), profiles).isEmpty()
