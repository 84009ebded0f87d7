"""Helpers for reading corpus tables, locating tokenizer files and training corpus models."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.language import LanguageProfiles, train_language_profiles
from milepost.llm.tasks import MEGABYTE
from milepost.llm.toxicity import ToxicityModel, train_toxicity_model
from milepost.sizing import estimated_bytes, is_small_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs for parallelism.

    A small Parquet file usually has one row group, so a single task would process all of it.
    Small tables with few files are therefore split into partitions of at least a megabyte.
    """
    docs = read_table(spark, corpus_dir, "documents")
    num_partitions = min(
        spark.sparkContext.defaultParallelism, estimated_bytes(docs) // MEGABYTE
    )
    if is_small_table(docs) and len(docs.inputFiles()) < num_partitions:
        return docs.repartition(num_partitions)
    return docs


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to the `TOKENIZER_DIR` env var."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def is_language_holdout() -> Column:
    """Flag the 20% of documents held out to evaluate language profiles; null for a null id."""
    return _assign_fold(5) == 0


def is_toxicity_holdout() -> Column:
    """Flag the 25% of documents held out to evaluate the toxicity model; null for a null id."""
    return _assign_fold(4) == 2


def build_language_profiles(docs: DataFrame) -> LanguageProfiles:
    return train_language_profiles(docs.where(~is_language_holdout()))


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity_model(docs, labels.where(~is_toxicity_holdout()))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
