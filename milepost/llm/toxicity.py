"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

The model is a sparse logistic regression on word and word-prefix features. Weights are
non-negative, so benign words cannot offset abusive ones. In addition to the usual loss, training
penalises the logit difference when the identity terms in a labelled sentence are swapped.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (AIES 2019).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_indices,
    from_list_array,
    splitmix64,
    run_start_mask,
    to_utf8_buffer,
)
from milepost.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactual_pairs
from milepost.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from milepost.llm.tasks import (
    MEGABYTE,
    map_batches,
    split_text_batches,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from milepost.llm.words import TokenizedTexts, tokenize_unicode
from milepost.operators.ranking import first_per_key
from milepost.storage.scratch import materialize

THRESHOLD = 0.3
# Word prefixes of these byte lengths are also features, so inflected forms share evidence.
_PREFIX_BYTE_LENGTHS = range(4, 9)
# A feature must be this many times as frequent in toxic rows as in non-toxic rows.
_MIN_LIFT = 3
_FEATURES_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Attributes:
        max_rows: Maximum number of labelled documents, sampled by id hash. Also caps the number
            of counterfactual sentence pairs generated from them.
        max_features: Maximum number of features; those most associated with toxicity are kept.
        min_evidence: Minimum G statistic for that association; 11 corresponds to p < 0.001.
        sparsity: L1 strength. It is divided by each feature's G statistic, so well-supported
            features are barely shrunk. The loss is summed over the documents.
        pairing: Weight of each pair's squared logit difference; 0 disables the penalty.
        identity_terms: Groups of interchangeable single-word identity terms.
    """

    max_rows: int = 20_000
    max_features: int = 4096
    min_evidence: float = 11.0
    sparsity: float = 20.0
    pairing: float = 2.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model stored as sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _vectorize_texts(texts, self.features).times(self.weights) + self.bias
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on documents (`doc_id`, `text`) and their labels (`doc_id`, `toxic`).

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is treated as
    toxic, and texts are deduplicated. With no usable labels, the model flags nothing as toxic.
    """
    sample_df = _sample_labelled_docs(docs, labels, training.max_rows)
    features, g_statistics = _select_features(sample_df, training)
    examples = with_computed_columns(
        sample_df,
        F.col("text"),
        lambda texts: _sparse_to_arrow(_vectorize_texts(texts, features)),
        _FEATURES_SCHEMA,
    )
    examples = examples.select(F.xxhash64("text", "toxic").alias("order"), "*").drop(
        "text"
    )
    examples = examples.toArrow().sort_by("order")
    deltas = (
        map_batches(
            sample_df,
            partial(_compute_counterfactual_deltas, features, training),
            f"order long, {_FEATURES_SCHEMA}",
        )
        .where(F.size("features") > 0)
        .orderBy("order")
        .limit(training.max_rows)
        .toArrow()
    )
    weights, bias = fit_paired_logistic(
        _sparse_from_arrow(examples, len(features)),
        examples["toxic"].to_numpy(),
        _sparse_from_arrow(deltas, len(features)),
        training.sparsity / g_statistics,
        training.pairing,
    )
    return ToxicityModel(features, weights, bias)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if score >= threshold, else 0).

    Only `text` is read, without truncation. Null or empty text gets the minimum score, the same as
    text with no matching features. All rows are kept, and identical texts get identical scores.
    """
    predicted = (F.col("score") >= threshold).cast("int")
    return _with_toxicity_score(docs, model, "score").withColumn("predicted", predicted)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unmodified."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_toxicity_score(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: [model.score(texts)],
        f"{output_col} double",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize up to `max_rows` rows of `text` and `toxic`, sampled by document id only."""
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        first_per_key(labelled_docs, ["doc_id"], ["text"])
        .select("text", "toxic")
        .distinct()
    )


def _select_features(
    sample_df: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxicity, and their G statistics."""
    toxic_rate = sample_df.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)

    toxic = F.col("toxic")
    harmless = F.col("harmless")
    g_statistic = sum(
        F.when(
            observed > 0,
            2 * observed * F.log(observed / (toxic + harmless) / expected_rate),
        ).otherwise(0)
        for observed, expected_rate in ((toxic, toxic_rate), (harmless, 1 - toxic_rate))
    )
    selected = (
        map_batches(sample_df, _count_features, "feature long, toxic int, harmless int")
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(harmless).alias("harmless"))
        .where(toxic * (1 - toxic_rate) > _MIN_LIFT * harmless * toxic_rate)
        .select("feature", g_statistic.alias("evidence"))
        .where(F.col("evidence") >= training.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(training.max_features)
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


def _count_features(batches):
    """Count features once per distinct word in a text, so repetition does not inflate counts."""
    for batch in split_text_batches(batches, MEGABYTE):
        words = tokenize_unicode(batch["text"])
        occurrences = np.sort(words.owners << 32 | words.ids)
        text_idx, word_ids = np.divmod(
            occurrences[run_start_mask(occurrences)], 1 << 32
        )
        is_toxic = batch["toxic"].to_numpy()[text_idx] == 1

        word_idx, hashes = _hash_word_features(words)
        features, feature_idx = np.unique(hashes, return_inverse=True)
        doc_freqs_by_class = (
            np.bincount(word_ids, mask) for mask in (is_toxic, ~is_toxic)
        )
        yield features, *(
            np.bincount(feature_idx, doc_freqs[word_idx]).astype(np.int32)
            for doc_freqs in doc_freqs_by_class
        )


def _compute_counterfactual_deltas(
    features: np.ndarray, training: TrainingConfig, batches
):
    """Yield a hash sort key and the feature vector difference for each counterfactual pair."""
    for batch in split_text_batches(batches, MEGABYTE):
        sentences = "\n".join(batch["text"].to_pylist())
        pairs = list(generate_counterfactual_pairs(sentences, training.identity_terms))
        if pairs:
            original, counterfactual = (
                _vectorize_texts(pa.array(texts), features) for texts in zip(*pairs)
            )
            sort_keys = [
                xxhash.xxh3_64_intdigest(sentence.encode()) >> 1
                for sentence, _ in pairs
            ]
            yield sort_keys, *_sparse_to_arrow(original.minus(counterfactual))


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Return a sparse matrix of log-scaled feature counts, with one row per text."""
    words = tokenize_unicode(texts)
    word_idx, hashes = _hash_word_features(words)
    feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    word_idx = word_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]

    features_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
    token_idx, feature_pos = lengths_to_indices(features_per_word[words.ids])
    packed_coords = (
        words.owners[token_idx] << 32
        | feature_idx[
            lengths_to_offsets(features_per_word)[words.ids[token_idx]] + feature_pos
        ]
    )
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    return SparseRows(
        *np.divmod(packed_coords, 1 << 32),
        np.log2(1 + counts),
        len(texts),
        len(features),
    )


def _hash_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for each distinct word and its prefixes, ordered by word."""
    data, offsets = to_utf8_buffer(words.vocabulary)
    hashes = [words.vocabulary_hashes()]
    prefix = np.zeros(len(offsets) - 1, np.uint64)
    for length in range(1, _PREFIX_BYTE_LENGTHS.stop):
        prefix = prefix << np.uint64(8) | data.take(
            offsets[:-1] + length - 1, mode="clip"
        )
        if length in _PREFIX_BYTE_LENGTHS:
            hashes.append(splitmix64(prefix))
    has_feature = np.diff(offsets)[:, None] >= np.array([0, *_PREFIX_BYTE_LENGTHS])
    return (
        np.nonzero(has_feature)[0],
        np.stack(hashes, axis=1).view(np.int64)[has_feature],
    )


def _sparse_to_arrow(matrix: SparseRows) -> list[pa.Array]:
    offsets = np.searchsorted(matrix.row, np.arange(matrix.height + 1))
    return [
        to_list_array(matrix.column, offsets),
        to_list_array(matrix.value.astype(np.float32), offsets),
    ]


def _sparse_from_arrow(table: pa.Table, num_features: int) -> SparseRows:
    col_idx, offsets = from_list_array(table["features"].combine_chunks())
    values, _ = from_list_array(table["values"].combine_chunks())
    return SparseRows(
        lengths_to_indices(np.diff(offsets))[0],
        col_idx,
        values,
        len(table),
        num_features,
    )
