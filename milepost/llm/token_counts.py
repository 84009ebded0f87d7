"""Token counting, budgeting and truncation based on per-prefix token counts.

Prefix lengths are measured in characters of the NFC-normalized text, which matches the original
unless it contains decomposed characters. The tokenizer normalizes first, so both forms produce
the same tokens.
"""

import json
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import to_list_array
from milepost.llm.prefix_bpe import validate_tokenizer_config, prefix_counter
from milepost.llm.tasks import MEGABYTE, sanitize_text, with_computed_columns

_BATCH_BYTES = 4 * MEGABYTE


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Add or replace `n_tokens`, `over_limit` and `fitting_chars`, computed on the full `text`.

    `fitting_chars` is the length of the longest prefix with at most `limit` tokens. Per-prefix
    counts are not returned; use `with_prefix_counts` to keep them for later queries. No special
    tokens are added, and a special token in the text counts as one token. Null text is treated as
    empty and has no tokens. All rows, including duplicates, and all other columns are preserved.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def count_tokens(texts):
        counter = prefix_counter(tokenizer_broadcast.value)
        counts, offsets = counter.tables(counter.composed(texts))
        prefix_lengths = [
            np.flatnonzero(doc_counts <= limit)[-1]
            for doc_counts in np.split(counts, offsets[1:-1])
        ]
        totals = counts[offsets[1:] - 1]
        return totals, totals > limit, prefix_lengths

    schema = "n_tokens long, over_limit boolean, fitting_chars long"
    return with_computed_columns(
        docs, sanitize_text(), count_tokens, schema, _BATCH_BYTES
    )


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Normalize `text` to NFC and add `prefix_tokens`, the token count of each prefix.

    Entry `i` is the token count of the first `i` characters. Null text becomes empty, with counts
    `[0]`. Rows are handled as in `with_token_counts`.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def count_prefix_tokens(texts):
        counter = prefix_counter(tokenizer_broadcast.value)
        normalized_texts = counter.composed(texts)
        return normalized_texts, to_list_array(*counter.tables(normalized_texts))

    schema = "text string, prefix_tokens array<int>"
    return with_computed_columns(
        docs, sanitize_text(), count_prefix_tokens, schema, _BATCH_BYTES
    )


def fitting_chars(budget: Column | int) -> Column:
    """Return the length of the longest prefix within the token budget, using `prefix_tokens`.

    Counts can decrease as a word is completed, so this finds the last entry within the budget
    rather than stopping at the first that exceeds it. Returns null for a null or negative budget.
    """
    lengths = F.transform(
        "prefix_tokens", lambda n_tokens, length: F.when(n_tokens <= budget, length)
    )
    return F.array_max(lengths)


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of `text` within the token budget, using `prefix_tokens`."""
    return F.substr(F.col("text"), F.lit(1), fitting_chars(budget))


def _broadcast_tokenizer(docs: DataFrame, tokenizer_path: str) -> Broadcast:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer_config(json.loads(tokenizer_json))
    return docs.sparkSession.sparkContext.broadcast(tokenizer_json)
