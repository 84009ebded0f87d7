"""Tests for prefix token counts against encoding each prefix with the tokenizers library."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.corpus import WORD_TOKENIZER_FILE, get_tokenizer_path
from milepost.llm.prefix_bpe import PrefixCounter
from milepost.llm.token_counts import (
    truncate_to_token_budget,
    with_prefix_counts,
    with_token_counts,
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
def tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    return lambda text: len(reference.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def check_prefixes(tokenizer, count):
    counter = PrefixCounter(Path(tokenizer).read_text(encoding="utf-8"))

    def assert_prefix_counts(texts):
        normalized = counter.composed(pa.array(texts))
        counts, offsets = counter.tables(normalized)
        counts_per_text = np.split(counts, offsets[1:-1])
        for raw_text, text, prefix_counts in zip(
            texts, normalized.to_pylist(), counts_per_text, strict=True
        ):
            assert prefix_counts.tolist() == [
                count(text[:length]) for length in range(len(text) + 1)
            ]
            assert prefix_counts[-1] == count(raw_text)

    return assert_prefix_counts


@hypothesis_settings
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_prefix_counts_match_library(check_prefixes, texts):
    check_prefixes(texts)


def test_repeated_and_concatenated_tokens_are_counted_exactly(
    check_prefixes, tokenizer
):
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab()
    tokens = sorted(token.removesuffix("</w>") for token in vocabulary)
    rng = random.Random(0)
    concatenated = ["".join(rng.choices(tokens, k=3)) for _ in range(1500)]
    check_prefixes(
        [
            *concatenated,
            *(fragment * 70 for fragment in ("a", "o", "!", ".", "_", "ha", "😂", "é")),
        ]
    )


def test_counts_tokens_for_edge_case_and_long_rows(spark, tokenizer, count):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        "ab" * 50_000,
        "é" * 20_000,
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    rows = collect_sorted_by_id(with_token_counts(docs_df, tokenizer, limit=1))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count(text), count(text) > 1) for text in texts
    ]
    assert [row.fitting_chars for row in rows[:6]] == [0, 0, 1, 2, 1, len("  two  ")]
    assert with_token_counts(make_documents(spark, []), tokenizer, limit=1).isEmpty()


def test_truncation_returns_longest_prefix_within_token_budget(spark, tokenizer, count):
    text = "Unquestionably we're understanding xqzzy things."
    prefix_counts_df = with_prefix_counts(
        make_documents(spark, [text, None]), tokenizer
    )
    budgets_df = prefix_counts_df.withColumn(
        "budget", F.explode(F.sequence(F.lit(0), F.lit(14)))
    )
    rows = values(
        budgets_df.withColumn("cut", truncate_to_token_budget(F.col("budget"))),
        "doc_id",
        "budget",
        "cut",
    )
    prefixes = [text[:length] for length in range(len(text) + 1)]
    expected = [max(p for p in prefixes if count(p) <= budget) for budget in range(15)]
    assert [truncated for *_, truncated in rows] == [*expected, *[""] * 15]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        with_token_counts(
            make_documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), limit=1
        )
