"""Tests for DartMinHash signatures, and for near-duplicate clusters against an all-pairs search."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import near_duplicates
from milepost.llm.darts import compute_dart_minhash
from milepost.llm.links import find_connected_components
from milepost.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from milepost.llm.prefix_filter import find_cross_cluster_candidates
from milepost.llm.shingles import Shingles
from milepost.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.plans import NO_COALESCE_CONF, configured
from tests.support.rows import values


def shingle_counts(text):
    words = re.findall(r"[^\W_]+", text.lower())
    starts = range(max(len(words) - 4, bool(words)))
    return Counter(tuple(words[start : start + 5]) for start in starts)


def label_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    multisets = [shingle_counts(text) for text in texts]

    def is_near_duplicate(a, b):
        intersection = multisets[a] & multisets[b]
        union = multisets[a] | multisets[b]
        is_similar = any(
            0 < 4 * size(union) <= 5 * size(intersection)
            for size in (Counter.total, len)
        )
        return is_similar or texts[a] == texts[b]

    nodes = range(len(texts))
    return label_components(
        nodes, (pair for pair in combinations(nodes, 2) if is_near_duplicate(*pair))
    )


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def compute_signatures(sets, length):
    entries = (
        (set_id, *item)
        for set_id, weighted_set in enumerate(sets)
        for item in weighted_set.items()
    )
    set_ids, elements, weights = zip(*entries)
    columns = np.array(set_ids), np.array(elements, np.uint64), np.array(weights)
    return compute_dart_minhash(*columns, len(sets), length)


@pytest.mark.parametrize("elements, scale", [(3, 0.01), (3, 5000), (40, 1), (3000, 3)])
def test_signature_collision_rate_approximates_weighted_jaccard(elements, scale):
    a, b = np.random.default_rng(elements).exponential(scale, (2, elements))
    signature_a, signature_b = compute_signatures(
        [dict(enumerate(a)), dict(enumerate(b))], 4096
    )
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.03)


def test_signatures_are_fully_populated_and_batch_independent():
    sets = [
        {element: 1 + element % 3 for element in range(size)} for size in range(1, 60)
    ]
    batched = compute_signatures(sets, 64)
    assert np.isfinite(batched).all()
    assert np.array_equal(
        batched, [compute_signatures([weighted_set], 64)[0] for weighted_set in sets]
    )


def test_shingles_are_weighted_by_count_and_ignore_case_and_punctuation():
    texts = pa.array(["a b a b a b a b", "A, b—a B a!", "Éa", "", "..."])
    (weighted, unweighted), (single,), (short,), *empty = (
        Shingles.of(texts, 5).units().to_pylist()
    )
    assert [len(hashes) for hashes in (weighted, unweighted, single, short)] == [
        4,
        2,
        1,
        1,
    ]
    assert set(single) < set(unweighted) < set(weighted) and empty == [[], []]


def test_clusters_match_brute_force(spark, large_data_plans):
    original = random_text("original", 120)
    passage = random_text("passage", 70)
    chain = [random_text("chain", 100)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], f"chain{step}", 2))
    texts = [
        *(mutate_text(original, seed, 1 + seed % 4) for seed in range(80)),
        *(f"{passage} {random_text(seed, 3 + seed)}" for seed in range(40)),
        *chain,
        *(
            f"{random_text('refrain', 10)} " * 40 + random_text(seed, 20)
            for seed in (200, 201)
        ),
        *(
            f"{random_text(seed, 4)} " * 40 + random_text("verses", 200)
            for seed in (202, 203)
        ),
        *[random_text("copied", 30)] * 90,
        *(random_text(seed, 50) for seed in range(100, 130)),
        "one two three four five six seven eight",
        "one two three four five six seven eight nine",
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 40 < len(set(expected.values())) < 150
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert values(clusters_df, "doc_id", "class_id") == sorted(expected.items())


def test_finds_pairs_missed_by_representatives_in_large_buckets(spark, monkeypatch):
    texts = [
        mutate_text(random_text("lost original", 105), seed, 2) for seed in range(150)
    ]
    expected = brute_force_clusters(texts)
    assert 5 < len(set(expected.values())) < 120
    monkeypatch.setattr(near_duplicates, "_FEW_CANDIDATES", 1)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(bands=16, band_rows=1)
    )
    assert values(clusters_df, "doc_id", "class_id") == sorted(expected.items())


def test_clusters_all_edge_case_rows(spark):
    long_text = random_text("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " end",
        "same",
        "same",
        "other",
        "Same!",
        "nameless",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 30, 30, 30, None, None]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts, ids))
    )
    singletons = [(doc_id, doc_id) for doc_id in range(2, len(EDGE_CASE_TEXTS))]
    expected = [
        (None, None),
        (None, 30),
        (0, 0),
        (1, 0),
        *singletons,
        (20, 20),
        (21, 20),
    ]
    assert values(clusters_df, "doc_id", "class_id") == [*expected, *[(30, 30)] * 3]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text(1, 100)
    texts = [
        mutate_text(text, 1, 1),
        text,
        text,
        "twice",
        "twice",
        None,
        "",
        "nameless",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [5, None, 7, 1, 1, 3, 2, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "digest") for doc_id in (None, 1, 2, 5)
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_connected_components_merge_across_partitions(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 1000) for n in range(1001, 1400)]
    edges = [*chain, *star, (-5, -5), (2000, 2001), (2001, 2000)]
    with configured(spark, NO_COALESCE_CONF):
        actual = values(
            find_connected_components(
                create_literal_df(spark, edges, "a long, b long")
            ),
            "node",
            "root",
        )
    expected = label_components({node for edge in edges for node in edge}, edges)
    assert [node for node, _ in actual] == sorted(expected)
    assert len({root for _, root in actual}) == len(set(expected.values()))
    assert all(expected[node] == expected[root] for node, root in actual)


def test_candidates_exclude_same_cluster_and_shared_passage_pairs(spark):
    large_cluster = [(node, 0, [*range(50), -node]) for node in range(1, 600)]
    overlapping = [
        (n, n, [*range(100, 130), *range(n * 20, n * 20 + 20)])
        for n in range(1000, 1600)
    ]
    sets = [*large_cluster, *overlapping, (9000, 9000, list(range(1, 50)))]
    sets_df = create_literal_df(spark, sets, "node long, root long, units array<long>")
    pairs_df = find_cross_cluster_candidates(sets_df, 0.8).distinct()
    assert values(pairs_df, "a", "b") == [(9000, n) for n in range(1, 600)]
