"""Synthetic texts and DataFrames covering edge-case rows."""

import random

import numpy as np
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "a",
    "  two  spaces\tand\r\nbreaks  　 ",
    "Ünïcödé İstanbul ΟΔΟΣ straße é ▁marker 日本語のテキスト 😀",
    "nul\0byte \x7f <|endoftext|> <s> it's we'll 12345",
]
_FRAGMENTS = [
    *"aaelnrstv'' \n\t\r.!<|>_19▁İßΣ😀한日\x7f\x1c\x85\xa0\u0301\u0338\u1112\u1161\u11ab\u212a",
    *(
        "  ",
        "the",
        "ing",
        "tion",
        "ha",
        "'re",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
    ),
]
# Generates both texts built from tokenizer edge cases and arbitrary texts.
EDGE_CASE_TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
    st.text(max_size=20),
)
# Names of the operators' output and intermediate columns, some with different casing.
CONFLICTING_COLUMNS = (
    "Score predicted lang_pred digest place overlap further computed computed_ spans n_hit ids "
    "N_TOKENS size shard slot sort_key node root bucket key part count cell block list"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Return a text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of `doc_id` and `text`; ids default to 0, 1, 2, ..."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    """Add the conflicting columns and one with a dotted name, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b")})


def collect_sorted_by_id(df):
    """Collect the rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def exact_neighbours(vectors, query_ids, k=5):
    """Return each query's top-k cosine similarities to other vectors, by (query id, vector id)."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {}
    for query_id in query_ids:
        cosines = np.round((unit_vectors * unit_vectors[query_id]).sum(axis=1), 14)
        cosines[query_id] = -2
        nearest |= {
            (query_id, n): cosines[n] for n in np.argsort(-cosines, kind="stable")[:k]
        }
    return nearest
