"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.llm.decontamination import drop_contaminated
from milepost.llm.language import filter_by_language
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.pieces import with_sentencepiece_ids
from milepost.llm.tasks import sanitize_text
from milepost.llm.toxicity import drop_toxic
from milepost.session import get_spark_session
from milepost.storage.scratch import materialize, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's language profiles."""
    return filter_by_language(docs, corpus.build_language_profiles(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    return drop_toxic(
        docs,
        corpus.build_toxicity_model(docs, corpus.read_table(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece `ids`, `n_tokens`, and whether they decode to its text."""
    encoded_df = with_sentencepiece_ids(
        docs, corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE), decoded=True
    )
    return encoded_df.withColumn(
        "round_trips", F.col("decoded") == sanitize_text()
    ).drop("decoded")


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = get_spark_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
