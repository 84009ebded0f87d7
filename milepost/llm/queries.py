"""Queries that run each corpus operator on a full table and return one compact row per item.

The input folder contains the Parquet tables `documents`, `labels`, `benchmark`, `conversations`
and `embeddings`. Large outputs are hashed so that runs or tools can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    get_tokenizer_path,
)
from milepost.llm.decontamination import with_contamination
from milepost.llm.language import with_language
from milepost.llm.near_duplicates import cluster_near_duplicates
from milepost.llm.neighbours import find_nearest_neighbours
from milepost.llm.pieces import with_sentencepiece_ids
from milepost.llm.sharding import assign_shards
from milepost.llm.tasks import sanitize_text
from milepost.llm.token_counts import with_token_counts
from milepost.llm.token_files import read_token_files, write_token_files
from milepost.llm.toxicity import with_toxicity
from milepost.storage.scratch import scratch_path

EOS_TOKEN_ID = 1
NUM_SHARDS = 16
CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 50

# DuckDB equivalent of `benchmark_contamination`, implemented as a join on every n-gram.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, size, place, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS place
        FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND size > 0)
    )
), phrases AS (
    SELECT doc_id, unnest([
        {'start': start, 'phrase': array_to_string(words[start : start + size - 1], ' ')}
        FOR start IN generate_series(1, len(words) - size + 1)], recursive := true)
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), occurrences AS (
    SELECT doc_id, item_id, size, start, start - place AS shift,
        start - dense_rank() OVER (PARTITION BY doc_id, item_id, shift ORDER BY start) AS run
    FROM phrases JOIN windows USING (phrase)
), matches AS (
    SELECT doc_id, item_id, range(min(start), max(start + size)) AS covered
    FROM occurrences GROUP BY doc_id, item_id, shift, run
), found AS (
    SELECT doc_id, list_unique(flatten(list(covered)))::BIGINT AS hit,
        list_sort(list_distinct(list(item_id))) AS items, max(len(covered)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(corpus.read_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    docs = corpus.read_documents(spark, folder).select("doc_id", "text")
    item_ids = F.array_sort(F.array_distinct(F.array_compact("spans.item_id")))
    return with_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def packed_token_files(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write token files to shared scratch storage, then read them back and checksum the ids."""
    output_path = scratch_path(spark)
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs,
        output_path,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizers),
        EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = corpus.read_documents(spark, folder)
    return with_language(docs, corpus.build_language_profiles(docs)).select(
        "doc_id", corpus.is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% of the labels from training."""
    docs = corpus.read_documents(spark, folder)
    model = corpus.build_toxicity_model(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id", corpus.is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash both results."""
    docs = corpus.read_documents(spark, folder)
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers)
    return with_sentencepiece_ids(docs, model_path, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to byte-balanced shards and checksum each text after the shuffle."""
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest neighbours, among all embeddings, of each `vec_id` divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how many characters fit in the context window."""
    docs = corpus.read_documents(spark, folder)
    counts_df = with_token_counts(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizers), CONTEXT_TOKENS
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fitting_chars"
    )
