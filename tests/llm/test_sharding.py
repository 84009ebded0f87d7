"""Tests that histogram sort produces balanced, ordered shards with contiguous slots."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.llm.sharding import assign_shards, write_shards
from milepost.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support.plans import configured, largest_partition_share, get_physical_plan
from tests.support.rows import values


def group_by_shard(sharded_df):
    """Return each shard's rows sorted by slot, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents of varying sizes, a third of which have identical text."""
    sizes = random.Random(0).choices(range(120), k=4000)
    texts = [
        *(f"{n}" + "é" * size for n, size in enumerate(sizes)),
        *["copy " * 30] * 2000,
    ]
    return materialize(make_documents(spark, texts))


def test_shard_sizes_meet_tolerance_when_duplicates_span_shards(skewed):
    shards = group_by_shard(assign_shards(skewed, 16, tolerance=0.01))
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert list(shards) == list(range(16))
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.01)
    rows = [row for rows in shards.values() for row in rows]
    assert sorted(row.doc_id for row in rows) == list(range(6000))
    assert all(row.size == len(row.text.encode()) + 1 for row in rows)


def test_slots_are_assigned_across_partitions_with_one_shuffle(spark, skewed):
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        sharded_df = assign_shards(skewed, 2)
        assert get_physical_plan(sharded_df).count("- Exchange") == 1
        assert largest_partition_share(sharded_df.where("slot >= 0")) < 0.15
        assert list(group_by_shard(sharded_df)) == [0, 1]


def test_dense_and_extreme_sort_keys_are_split_exactly(spark):
    ids = [-(2**63), *range(-20, 78), 2**63 - 1]
    sort_key = (F.col("doc_id"), F.col("doc_id"))
    sharded_df = assign_shards(
        make_documents(spark, [""] * 100, ids), 4, 0, sort_key, F.lit(1)
    )
    actual = [
        [row.doc_id for row in rows] for rows in group_by_shard(sharded_df).values()
    ]
    assert actual == [ids[start : start + 25] for start in range(0, 100, 25)]


def test_assigns_slots_to_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, "twice", "twice"]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    rows = [
        row
        for rows in group_by_shard(assign_shards(docs_df, 16)).values()
        for row in rows
    ]
    assert sorted(row.size for row in rows) == sorted(
        len((t or "").encode()) + 1 for t in texts
    )
    assert {(row.place, row.sort_key) for row in rows} == {("place", "sort_key")}
    assert len({row.shard for row in rows if row.doc_id == 99}) == 1
    assert assign_shards(make_documents(spark, []), 16).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, skewed, tmp_path):
    write_shards(skewed, str(tmp_path / "out"), 3)
    assert values(spark.read.parquet(str(tmp_path / "out")), "doc_id") == list(
        range(6000)
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
