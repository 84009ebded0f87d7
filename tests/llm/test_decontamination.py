"""Tests for suffix arrays and contamination detection against a brute-force search."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    with_contamination,
)
from milepost.llm.suffix_array import PatternSearch, SuffixArray
from milepost.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    hypothesis_settings,
    random_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.rows import values

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def match_lengths(item, words):
    """Yield every pair of start offsets with the length of the exact match there."""
    for item_start in range(len(item)):
        for start in range(len(words)):
            is_equal = [a == b for a, b in zip(item[item_start:], words[start:])]
            yield item_start, start, [*is_equal, False].index(False)


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    longest = 0
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for _, start, length in match_lengths(item, words):
            if length >= min(window, len(item)):
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
                longest = max(longest, length)
    return (
        len(words),
        len(hit_positions),
        matched_ids,
        longest,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 9]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert SuffixArray(np.array(text)).order.tolist() == expected


@hypothesis_settings
@given(
    symbols=st.lists(st.integers(0, 1), max_size=80),
    wanted=st.lists(st.integers(0, 2), max_size=20),
    limit=st.integers(0, 100),
)
def test_search_finds_all_occurrences_of_longest_match_within_limit(
    symbols, wanted, limit
):
    text = [*symbols, 9]
    pattern = [*wanted, *symbols[len(wanted) :], *wanted]
    suffix_array = SuffixArray(np.array(text), len(pattern))
    search = PatternSearch(suffix_array, np.array([*pattern, -1]))
    expected_lengths = np.zeros((len(pattern), len(text)), int)
    for pattern_start, start, length in match_lengths(pattern, text):
        expected_lengths[pattern_start, start] = min(length, limit)
    matches = search.longest(np.arange(len(pattern)), limit)
    for expected, length, low, high in zip(expected_lengths, *matches, strict=True):
        assert length == expected.max()
        assert (
            sorted(suffix_array.order[low:high])
            == np.flatnonzero(expected == length).tolist()
        )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 150], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, block_bytes):
    items = [
        (n, random_text(n, size, vocabulary=3))
        for n, size in enumerate([3, 5, 6, 7, 20, 30])
    ]
    items += [
        items[4],
        (4, "ÜNÏCÖDÉ İstanbul"),
        (10, "İSTANBUL"),
        (11, None),
        (12, "--"),
    ]
    sizes = random.Random(1).choices(range(40), k=60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(-n, size, 3) for n, size in enumerate(sizes)),
        items[5][1].upper(),
    ]
    result_df = with_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 6, 5, block_bytes
    )
    assert [
        (
            r.n_words,
            r.n_hit,
            {span.item_id for span in r.spans},
            r.longest_match,
            r.contaminated,
        )
        for r in collect_sorted_by_id(result_df)
    ] == [brute_force_contamination(text, items, 6) for text in texts]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = random_text("item", 13)
    halves = [" ".join(item.split()[:7]), " ".join(item.split()[7:])]
    texts = [
        f"{item} {random_text(1, 247)}",
        f"{item} {random_text(1, 248)}",
        *halves,
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, 2, 3, None, None])
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(None, item)]))
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [None, None, 1, 2, 3]


def test_locates_match_at_end_of_long_text_without_shuffle(spark):
    item = random_text("item", 20)
    docs_df = create_literal_df(
        spark, [(1, "la " * 800_000 + item)], "doc_id long, text string"
    )
    result_df = with_contamination(
        with_conflicting_columns(docs_df), make_benchmark(spark, [(7, item)])
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert values(result_df, "spans", "n_hit") == [([("7", 800_000, 800_020)], 20)]


def test_long_items_match_in_full_even_when_repetitive(spark):
    items = [(1, random_text("item", 100_000)), (2, "la " * 100_000)]
    texts = [f"before {items[0][1]} after", "la " * 150_000, "la " * 70_000]
    result_df = with_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert [
        (row.n_hit, row.longest_match) for row in collect_sorted_by_id(result_df)
    ] == [
        (100_000, 100_000),
        (150_000, 100_000),
        (70_000, 70_000),
    ]


def test_handles_empty_benchmark_or_documents(spark):
    clean_df = with_contamination(
        make_documents(spark, ["some words"]), make_benchmark(spark, [])
    )
    assert values(clean_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert with_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = [None, *(random_text(n, 30, vocabulary=4) for n in range(12))]
    items = [(1, random_text("a", 15, vocabulary=4)), (2, "w1 unknown w2 w3")]
    expected = {}
    for item_id, item in items:
        for doc_id, text in enumerate(texts):
            for item_start, start, length in match_lengths(
                tokenize_words(item), tokenize_words(text)
            ):
                if length > expected.get((str(item_id), item_start), [0])[0]:
                    expected[str(item_id), item_start] = (length, doc_id, start)
    matches_df = find_longest_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert values(matches_df, *matches_df.columns) == sorted(
        key + match for key, match in expected.items()
    )
