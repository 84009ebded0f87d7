"""Tests for committing, merging and registering tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df
from milepost.storage import tables
from milepost.storage.catalog import register_tables
from milepost.storage.declaration import Layer, Table, bigint, text
from milepost.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from milepost.storage.upserts import compact, replace_keys, replace_partitions, upsert
from milepost.storage.warehouse import ConcurrentWrite, MissingTable, Warehouse
from tests.support.rows import frame, values

ITEMS = Table(
    Layer.STAGING, "items", (text("key"), bigint("version")), key=("key",), stamp="at"
)
OTHERS = replace(ITEMS, name="others")
PARTITIONED_ITEMS = replace(ITEMS, name="by_key", partition_by=("key",))


def items(spark, *rows):
    return create_literal_df(spark, rows, ITEMS.declared_schema).coalesce(1)


def stored(source, table=ITEMS):
    return values(source.read(table), "key", "version")


def append(warehouse, *rows, table=ITEMS):
    with warehouse.transaction() as tx:
        tx.append(table, items(tx.spark, *rows))


def upsert_latest(warehouse, *rows):
    with warehouse.transaction() as tx:
        changes_df = upsert(tx, ITEMS, items(tx.spark, *rows), [F.desc("version")])
        return values(changes_df, "key", "version", "sign")


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingTable, match="STAGING.ITEMS"):
        warehouse.read(ITEMS)


def test_transaction_commits_tables_atomically(spark, warehouse):
    append(warehouse, ("a", 1))
    with warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark, ("a", 2)))
        tx.replace(OTHERS, tx.read(ITEMS))
        assert stored(warehouse) == [("a", 1)]
        assert not warehouse.snapshot().holds(OTHERS)
    assert stored(warehouse) == stored(warehouse, OTHERS) == [("a", 2)]


def test_failed_transaction_leaves_table_unchanged(spark, warehouse):
    append(warehouse, ("a", 1))
    failing_df = items(spark, ("a", 3)).where(F.raise_error("task lost").isNull())
    with pytest.raises(Exception, match="task lost"), warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark, ("a", 2)))
        tx.replace(OTHERS, failing_df)
    assert stored(warehouse) == [("a", 1)]


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    append(warehouse, ("a", 1))
    snapshot = warehouse.snapshot()
    with warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark))
    assert (stored(snapshot), stored(warehouse)) == ([("a", 1)], [])
    assert warehouse.superseded_segments() == snapshot.paths(ITEMS)


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(OTHERS, items(spark, ("b", 1)))
        append(warehouse, ("a", 1))
    assert (stored(warehouse), stored(warehouse, OTHERS)) == ([("a", 1)], [("b", 1)])


def test_concurrent_write_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentWrite), warehouse.transaction() as tx:
        tx.append(ITEMS, items(spark, ("late", 1)))
        append(warehouse, ("first", 1))
    assert stored(warehouse) == [("first", 1)]


def test_snapshot_reads_latest_commit(warehouse):
    for commit_number in range(1, 20):
        with warehouse.transaction() as tx:
            tx.record_progress("job", commit_number)
        assert warehouse.snapshot().progress("job") == commit_number


def test_appended_rows_are_consumed_exactly_once(warehouse):
    def consume_appended_keys():
        with warehouse.transaction() as tx:
            appended_df = tx.take_appended(ITEMS, "job")
        return None if appended_df is None else values(appended_df, "key")

    append(warehouse, ("a", 1))
    assert (consume_appended_keys(), consume_appended_keys()) == (["a"], None)
    append(warehouse, ("b", 1))
    append(warehouse, ("c", 1))
    assert consume_appended_keys() == ["b", "c"]


def test_upsert_keeps_latest_version_regardless_of_arrival_order(
    warehouse, either_plans
):
    upsert_latest(warehouse, ("a", 2), ("a", 1), ("b", 1))
    changes = upsert_latest(warehouse, ("a", 1), ("b", 3), ("c", 1), ("c", 1))
    assert changes == [("b", 1, -1), ("b", 3, 1), ("c", 1, 1)]
    assert upsert_latest(warehouse) == []
    assert stored(warehouse) == [("a", 2), ("b", 3), ("c", 1)]


def test_replayed_upsert_preserves_audit_timestamps(warehouse, either_plans):
    upsert_latest(warehouse, ("a", 1))
    rows_before = warehouse.read(ITEMS).collect()
    upsert_latest(warehouse, ("a", 1))
    assert warehouse.read(ITEMS).collect() == rows_before


def test_upsert_rewrites_only_files_with_a_matching_key(
    spark, tmp_path, large_data_plans
):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    upsert_latest(warehouse, ("a", 1), ("b", 1))
    unchanged_files = set(warehouse.read(ITEMS).inputFiles())
    upsert_latest(warehouse, ("c", 1), ("d", 1))
    assert upsert_latest(warehouse, ("c", 2)) == [("c", 1, -1), ("c", 2, 1)]
    assert unchanged_files < set(warehouse.read(ITEMS).inputFiles())
    assert stored(warehouse) == [("a", 1), ("b", 1), ("c", 2), ("d", 1)]


def test_replaced_file_is_not_reread_via_parent_directory(
    spark, warehouse, large_data_plans
):
    with warehouse.transaction() as tx:
        tx.append(ITEMS, items(spark, ("a", 1), ("b", 1)).repartitionByRange(2, "key"))
        assert len(tx.read(ITEMS).inputFiles()) == 2
    for row in [("a", 2), ("c", 1), ("d", 1)]:
        upsert_latest(warehouse, row)
    assert stored(warehouse) == [("a", 2), ("b", 1), ("c", 1), ("d", 1)]
    file_paths = [
        path for path in warehouse.snapshot().paths(ITEMS) if path.endswith(".parquet")
    ]
    assert len(file_paths) == 1


def test_first_upsert_deduplicates_external_data(spark, warehouse, large_data_plans):
    external_df = materialize(items(spark, ("a", 1), ("a", 2)))
    with warehouse.transaction() as tx:
        tx.adopt(ITEMS, external_df.inputFiles())
    upsert_latest(warehouse, ("b", 1))
    assert stored(warehouse) == [("a", 2), ("b", 1)]
    assert external_df.count() == 2


def test_replace_keys_deletes_rows_with_null_safe_matching(
    spark, warehouse, either_plans
):
    append(warehouse, (None, 1), ("gone", 1), ("kept", 1))
    with warehouse.transaction() as tx:
        keys_df = items(spark, (None, 0), ("gone", 0)).select("key")
        replace_keys(tx, ITEMS, keys_df, items(spark, (None, 2)))
    assert stored(warehouse) == [(None, 2), ("kept", 1)]


def test_replace_partitions_preserves_other_partitions_with_special_values(
    spark, warehouse
):
    other_rows = [("", 1), ("007", 1), ("a b/{c},[d]%", 1)]
    append(warehouse, *other_rows, ("z", 1), table=PARTITIONED_ITEMS)
    files_before = set(warehouse.read(PARTITIONED_ITEMS).inputFiles())
    with warehouse.transaction() as tx:
        replace_partitions(
            tx, PARTITIONED_ITEMS, F.col("key") == "z", items(spark, ("z", 2))
        )
    assert stored(warehouse, PARTITIONED_ITEMS) == [*other_rows, ("z", 2)]
    assert len(
        files_before & set(warehouse.read(PARTITIONED_ITEMS).inputFiles())
    ) == len(other_rows)


def test_compaction_preserves_rows(warehouse):
    for version in range(3):
        append(warehouse, ("a", version))
    rows_before = sorted(warehouse.read(ITEMS).collect())
    with warehouse.transaction() as tx:
        compact(tx, ITEMS)
    assert sorted(warehouse.read(ITEMS).collect()) == rows_before
    assert len(warehouse.read(ITEMS).inputFiles()) == 1


def test_registered_views_match_committed_tables(spark, warehouse):
    def make_country_member_df(member_id, country_table):
        record = {"member_id": member_id, "country_table": country_table}
        return frame(spark, tables.COUNTRY_MEMBERS, [record])

    old_schema_df = materialize(create_literal_df(spark, [("1",)], "member_id string"))
    documents_table = tables.REDEMPTION_DOCUMENTS
    with warehouse.transaction() as tx:
        tx.replace(
            tables.COUNTRY_MEMBERS, make_country_member_df("superseded", "table_usa")
        )
        tx.replace(tables.COUNTRY_MEMBERS, make_country_member_df("1", "table_usa"))
        tx.append(tables.COUNTRY_MEMBERS, make_country_member_df("2", "table_india"))
        tx.replace(tables.REDEMPTION_FACT, frame(spark, tables.REDEMPTION_FACT, []))
        tx.adopt(documents_table, old_schema_df.inputFiles())
        tx.append(
            documents_table,
            frame(spark, documents_table, [{"member_id": "2", "line_number": 7}]),
        )
    for _ in range(2):
        register_tables(warehouse.snapshot(), prefix=" Trial_")

    assert len(spark.catalog.listDatabases("trial_*")) == len(Layer)
    assert values(spark.table("trial_marts.table_usa"), "member_id") == ["1"]
    assert spark.table("trial_marts.table_canada").isEmpty()
    fact_df = spark.table("trial_marts.fct_member_redemptions")
    assert (
        fact_df.isEmpty()
        and fact_df.dtypes == warehouse.read(tables.REDEMPTION_FACT).dtypes
    )
    raw_df = spark.table("trial_raw.raw_redemption_feed_hist")
    assert values(raw_df, "member_id", "line_number") == [("1", None), ("2", 7)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
