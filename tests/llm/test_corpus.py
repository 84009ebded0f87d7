"""Tests for reading documents from a corpus directory."""

from pyspark.sql import functions as F

from milepost.llm.corpus import read_documents, read_table
from milepost.sizing import SMALL_TABLE_BYTES
from tests.support.plans import configured, get_physical_plan


def test_single_row_group_is_repartitioned_across_cores(spark, samples):
    folder = str(samples / "sf0.1")
    docs_df = read_documents(spark, folder)
    partition_sizes = [
        row["count"]
        for row in docs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= min(spark.sparkContext.defaultParallelism, 8)
    assert sum(partition_sizes) == read_table(spark, folder, "documents").count()


def test_large_table_is_not_shuffled(spark, samples):
    with configured(spark, {SMALL_TABLE_BYTES: "0"}):
        assert "Exchange" not in get_physical_plan(
            read_documents(spark, str(samples / "sf0.1"))
        )
