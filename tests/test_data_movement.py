"""Tests that steps on large tables process only the rows they can affect. All data is synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from milepost.incremental import corrections
from milepost.jobs.build import build_tables
from milepost.operators import ranking
from milepost.operators.changes import join_snapshots
from milepost.operators.frames import create_literal_df
from milepost.operators.sieve import Sieve
from milepost.operators.timelines import join_as_of
from milepost.plans import marts, redemptions
from milepost.plans.layers import Layers
from milepost.quality import profiling
from milepost.sizing import (
    HOT_KEY_ROWS,
    BLOOM_FILTER_BYTES,
    SMALL_TABLE_BYTES,
    SPLIT_BYTES,
)
from milepost.storage import tables, upserts
from milepost.storage.declaration import Table
from milepost.storage.upserts import upsert
from milepost.streaming import waiting
from milepost.streaming.runner import AVAILABLE_NOW, start_stream, read_record_stream
from tests.support.plans import configured, get_physical_plan
from tests.support.rows import (
    SETTINGS,
    row_multiset,
    frame,
    load_timestamp,
    member,
    make_redemption,
    store_raw,
    values,
    write_parquet,
)

BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"
FILE_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STAGING = (tables.STG_MEMBERS, tables.STG_REDEMPTIONS)


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with configured(spark, {SMALL_TABLE_BYTES: "0"}):
        yield


def spy_on(target, name):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def release(tx, **month_by_txn_id):
    table = tables.RELEASED_REDEMPTIONS
    records = [
        {"txn_id": txn_id, "received_at": load_timestamp(month)}
        for txn_id, month in month_by_txn_id.items()
    ]
    return upsert(tx, table, frame(tx.spark, table, records), ["received_at"])


@pytest.mark.parametrize("size, most_suspects", [(10**6, 2400), (1024, 6000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, size, most_suspects):
    df = spark.range(20000).select(
        "id", F.nullif("id", F.lit(0)).cast("string").alias("key")
    )
    with configured(spark, {BROADCAST_BYTES: "1", BLOOM_FILTER_BYTES: size}):
        candidates_df, unmatched_df = Sieve.of(df.where("id % 10 = 0"), ["key"]).split(
            df, ["key"]
        )
        candidate_ids = values(candidates_df, "id")
        unmatched_ids = values(unmatched_df, "id")
    assert (
        set(range(0, 20000, 10)) <= set(candidate_ids)
        and len(candidate_ids) < most_suspects
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20000))


def test_upsert_copies_unaffected_rows_without_shuffle(warehouse):
    with warehouse.transaction() as tx:
        release(tx, a=2, b=2, c=2)
        with spy_on(Table, "gather") as gather_spy:
            changes_df = release(tx, a=1)
        assert [
            values(call.args[1], "txn_id") for call in gather_spy.call_args_list
        ] == [["a"]]
        assert values(changes_df, "txn_id", "sign") == [("a", -1), ("a", 1)]
    actual = values(
        warehouse.read(tables.RELEASED_REDEMPTIONS), "txn_id", "received_at"
    )
    assert actual == [
        ("a", load_timestamp(1)),
        ("b", load_timestamp(2)),
        ("c", load_timestamp(2)),
    ]


@pytest.fixture
def landed(warehouse):
    records = [
        make_redemption("plain", "1"),
        make_redemption("revised", "2"),
        make_redemption("revised", "2", load_timestamp(2), miles_redeemed="7"),
        make_redemption("revised", "unknown", load_timestamp(3)),
        make_redemption("orphan", "unknown"),
    ]
    store_raw(warehouse, [member("1"), member("2")], records)
    return warehouse


def build(warehouse, *wanted):
    with configured(
        warehouse.spark, {SMALL_TABLE_BYTES: 10**9}
    ), warehouse.transaction() as tx:
        build_tables(tx, SETTINGS, wanted)
    return warehouse.snapshot()


def test_staging_ranks_only_revised_and_orphaned_transactions(landed):
    with spy_on(redemptions, "first_per_key") as rank_spy, landed.transaction() as tx:
        build_tables(tx, SETTINGS, STAGING)
        assert set(values(rank_spy.call_args.args[0], "txn_id")) == {
            "orphan",
            "revised",
        }
    staged = values(landed.read(tables.STG_REDEMPTIONS), "txn_id", "miles_redeemed")
    assert staged == [("plain", 1000), ("revised", 7)]
    assert values(landed.read(tables.HELD_REDEMPTIONS), "txn_id") == [
        "orphan",
        "revised",
    ]


def test_summary_build_reuses_monthly_totals(landed):
    summary = tables.COUNTRY_SUMMARY
    with spy_on(marts, "totals_of_months") as totals_spy:
        snapshot = build(landed, tables.REDEMPTION_FACT, summary)
    expected_df = marts.country_summary(snapshot.read(tables.REDEMPTION_FACT))
    assert totals_spy.called and row_multiset(
        snapshot.read(summary), summary
    ) == row_multiset(expected_df, summary)


def test_stream_caps_micro_batch_split_size(spark, warehouse, tmp_path):
    def record_split_size(tx, batch_df):
        tx.record_progress("split", batch_df.sparkSession.conf.get(FILE_SPLIT_BYTES))

    write_parquet(
        tmp_path / "in" / "one.parquet", tables.RAW_REDEMPTION_FEED, [make_redemption()]
    )
    source = read_record_stream(
        spark, str(tmp_path / "in"), tables.RAW_REDEMPTION_FEED, AVAILABLE_NOW
    )
    start_stream(
        warehouse, "sizes", source, record_split_size, AVAILABLE_NOW
    ).awaitTermination()
    assert warehouse.snapshot().progress("split") == str(SPLIT_BYTES)


def test_orphan_reason_joins_only_rows_without_valid_member(landed):
    with spy_on(redemptions, "with_orphan_reason") as join_spy:
        orphans_df = Layers(landed.snapshot(), SETTINGS).read(tables.ORPHAN_REDEMPTIONS)
    assert values(join_spy.call_args.args[0], "member_id") == ["unknown"] * 2
    assert values(orphans_df, "txn_id") == ["orphan", "revised"]


def test_orphan_replay_compares_only_valid_rows_with_matching_txn_id(landed):
    snapshot = build(landed, *STAGING, tables.ORPHAN_REDEMPTIONS)
    with spy_on(corrections, "flag_matches") as join_spy:
        outcomes_df = corrections.get_orphan_replay_outcomes(snapshot, snapshot)
    assert values(join_spy.call_args.args[1], "txn_id") == ["revised"]
    assert values(outcomes_df, "txn_id", "is_current") == [
        ("orphan", False),
        ("revised", False),
    ]


def test_fact_shuffle_excludes_derived_columns(landed):
    build(landed, *STAGING)
    with spy_on(Table, "gather") as gather_spy:
        snapshot = build(landed, tables.REDEMPTION_FACT)
    [(_, shuffled_df)] = [call.args for call in gather_spy.call_args_list]
    assert not {"member_tier_name", "partner_type", "mart_loaded_at"} & set(
        shuffled_df.columns
    )
    assert (
        values(snapshot.read(tables.REDEMPTION_FACT), "member_tier_name")
        == ["Gold"] * 2
    )


def test_join_snapshots_does_not_duplicate_join_key_in_shuffle(spark):
    before_df, after_df = (
        spark.range(n, n + 2).withColumn("x", F.col("id") * n) for n in (1, 2)
    )
    joined_df = join_snapshots(before_df, after_df, ["id"])
    shuffles = [
        node
        for node in get_physical_plan(joined_df).split("\n\n")
        if "hashpartitioning" in node
    ]
    assert len(shuffles) == 2 and not any(
        "before#" in s or "after#" in s for s in shuffles
    )
    assert values(joined_df, "id", "before.x", "after.x") == [
        (1, 1, None),
        (2, 2, 4),
        (3, None, 6),
    ]


@pytest.mark.parametrize("own, in_jobs", [("1g", SPLIT_BYTES), ("1k", 1024)])
def test_transaction_caps_split_size_and_restores_session_conf(
    spark, warehouse, own, in_jobs
):
    with configured(spark, {FILE_SPLIT_BYTES: own}):
        with warehouse.transaction():
            with pytest.raises(KeyError), warehouse.transaction():
                raise KeyError
            assert spark.conf.get(FILE_SPLIT_BYTES) == str(in_jobs)
        assert spark.conf.get(FILE_SPLIT_BYTES) == own


def test_summary_member_count_prunes_fact_measure_columns(landed):
    snapshot = build(landed, tables.REDEMPTION_FACT, tables.COUNTRY_SUMMARY)
    monthly_df = snapshot.read(tables.MONTHLY_TOTALS)
    fact_df = snapshot.read(tables.REDEMPTION_FACT)
    read_schema = "struct<member_id:string,partner:string,partner_type:string,redemption_status:string>"
    assert f"ReadSchema: {read_schema}" in get_physical_plan(
        marts.summary_from_monthly_totals(monthly_df, fact_df)
    )


def test_fact_from_raw_feed_ranks_only_revised_transactions(landed):
    with spy_on(redemptions, "first_per_key") as rank_spy:
        fact_df = Layers(landed.snapshot(), SETTINGS).read(tables.REDEMPTION_FACT)
    assert values(rank_spy.call_args.args[0], "txn_id") == ["revised"] * 2
    assert values(fact_df, "txn_id", "miles_redeemed") == [
        ("plain", 1000),
        ("revised", 7),
    ]


@pytest.mark.parametrize("hot_rows, tripled", [(1000, False), (4, True)])
def test_find_duplicate_keys_expands_rows_only_for_hot_keys(spark, hot_rows, tripled):
    records = [
        make_redemption("once"),
        *[make_redemption("twice", source_file_name=None)] * 2,
    ]
    records += [
        make_redemption("often", partner=p, source_file_name=f)
        for p in (None, "")
        for f in "abc"
    ]
    empty_members_df = frame(spark, tables.RAW_MEMBER_FEED, [])
    with configured(spark, {HOT_KEY_ROWS: hot_rows}):
        duplicates_df = profiling.find_duplicate_keys(
            empty_members_df, frame(spark, tables.RAW_REDEMPTION_FEED, records)
        )
    assert ("Expand" in get_physical_plan(duplicates_df)) == tripled
    counts = values(
        duplicates_df, "key_value", "row_count", "file_count", "version_count"
    )
    assert counts == [("often", 6, 3, 2), ("twice", 2, 0, 1)]


def test_daily_as_of_join_matches_general_path_without_physical_join(spark):
    days = [None, *(date(2024, 1, day) for day in range(1, 5))]
    lookup_rows = [(key, day) for key in ("a", "b", None) for day in days]
    state_rows = [
        ("a", days[2], 5),
        ("a", days[3], 3),
        ("a", days[4], 9),
        (None, days[1], 1),
    ]
    df = create_literal_df(spark, lookup_rows, "key string, day date")
    states_df = create_literal_df(
        spark, state_rows, "key string, since date, state int"
    )
    args = (df, states_df, "key", "day", "since", "state")
    daily_df = join_as_of(*args, daily=True)
    general_df = join_as_of(*args)
    assert "Join" not in get_physical_plan(daily_df)
    assert values(daily_df, *general_df.columns) == values(
        general_df, *general_df.columns
    )


def test_fact_from_raw_feed_is_repartitioned_once_into_one_file_per_month(landed):
    with spy_on(Table, "gather") as gather_spy, landed.transaction() as tx:
        build_tables(tx, SETTINGS, [tables.REDEMPTION_FACT])
    [(_, shuffled_df)] = [call.args for call in gather_spy.call_args_list]
    [file] = landed.read(tables.REDEMPTION_FACT).inputFiles()
    assert "member_age_group" not in shuffled_df.columns
    assert "member_country=USA/month=2024-07-01" in file


def test_upsert_inserts_new_keys_without_ranking(warehouse):
    with spy_on(ranking, "first_per_key") as rank_spy, warehouse.transaction() as tx:
        release(tx, a=2, b=2)
        release(tx, b=1, c=1)
        assert values(rank_spy.call_args.args[0], "txn_id") == ["b", "b"]
    assert values(warehouse.read(tables.RELEASED_REDEMPTIONS), "txn_id") == [
        "a",
        "b",
        "c",
    ]


def test_staging_joins_only_rows_with_missing_members(landed):
    with spy_on(redemptions, "lookup") as join_spy, landed.transaction() as tx:
        build_tables(tx, SETTINGS, STAGING)
        assert values(join_spy.call_args.args[0], "member_id") == ["unknown"] * 2


def test_only_hot_keys_are_ranked_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.when(F.col("id") < 6, F.col("id") % 3))
    rank_args = (["key", F.isnull("key")], [F.desc("id")])
    pruned_df = ranking.prune_and_repartition(df, *rank_args, F.isnull("key"))
    assert values(pruned_df, "id") == [0, 1, 2, 3, 4, 5, 99]
    deduped_df = ranking.first_per_key(
        ranking.prune_and_repartition(df, *rank_args, None), *rank_args
    )
    assert get_physical_plan(deduped_df).count(
        "hashpartitioning"
    ) == 1 and "Partial" not in get_physical_plan(deduped_df)
    assert values(deduped_df, "id") == [3, 4, 5, 99]


@pytest.fixture
def busy_july(spark, warehouse):
    records = [make_redemption(f"T{n}", str(n % 2)) for n in range(200)]
    records += [
        make_redemption("stray", "0"),
        make_redemption("stray", "1", load_timestamp(2), txn_date="20190305"),
    ]
    store_raw(warehouse, [member("0"), member("1", country="IN")], records)
    with configured(spark, {BROADCAST_BYTES: "1"}):
        yield warehouse


def get_rebalanced_during_build(warehouse, *wanted):
    with spy_on(
        type(warehouse.spark.range(0)), "hint"
    ) as hint_spy, warehouse.transaction() as tx:
        build_tables(tx, SETTINGS, wanted)
        rebalanced_dfs = [
            call.args[0]
            for call in hint_spy.call_args_list
            if call.args[1] == "rebalance"
        ]
        return [values(df, "txn_id") for df in rebalanced_dfs if "txn_id" in df.columns]


def test_only_sparse_months_are_rebalanced_on_write(busy_july):
    fact = tables.REDEMPTION_FACT
    assert get_rebalanced_during_build(busy_july, *STAGING, fact) == [
        ["stray"],
        ["stray"],
    ]
    actual = values(busy_july.read(fact), "member_country", "month")
    july = date(2024, 7, 1)
    assert actual == [
        ("IND", date(2019, 3, 1)),
        *[("IND", july)] * 100,
        *[("USA", july)] * 100,
    ]


def test_no_month_skips_rebalance_when_file_count_would_be_too_high(spark):
    days = [(date(2024, month, 9),) for month in range(1, 13)]
    df = create_literal_df(spark, days, "txn_date date")
    fact = tables.REDEMPTION_FACT
    assert len(fact.full_months(df, 5)) == 12 and not fact.full_months(df, 50)


def test_staged_members_are_routed_to_country_tables_without_shuffle(busy_july):
    build(busy_july, tables.STG_MEMBERS)
    with spy_on(Table, "gather") as gather_spy:
        snapshot = build(busy_july, tables.COUNTRY_MEMBERS)
    assert not gather_spy.called
    routed = values(snapshot.read(tables.COUNTRY_MEMBERS), "country_table", "member_id")
    assert routed == [("table_india", "1"), ("table_usa", "0")]


def test_fact_from_raw_feed_joins_member_profiles_after_ranking(busy_july):
    fact = tables.REDEMPTION_FACT
    with spy_on(redemptions, "first_per_key") as rank_spy:
        assert get_rebalanced_during_build(busy_july, fact) == [["stray"]]
    assert "member_name" not in rank_spy.call_args.args[0].columns
    rows_from_feed = row_multiset(busy_july.read(fact), fact)
    assert rows_from_feed.total() == 201 and rows_from_feed == row_multiset(
        build(busy_july, fact).read(fact), fact
    )


def test_fact_is_written_with_zstd_compression(landed):
    files = (
        build(landed, tables.REDEMPTION_FACT).read(tables.REDEMPTION_FACT).inputFiles()
    )
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_redemption_micro_batch_is_not_rematerialized_or_repartitioned(
    warehouse, tmp_path
):
    input_dirs = tmp_path / "members", tmp_path / "redemptions"
    records = [
        make_redemption("a"),
        make_redemption("a", at=load_timestamp(2)),
        make_redemption("b", "unknown"),
    ]
    write_parquet(input_dirs[0] / "one.parquet", tables.RAW_MEMBER_FEED, [member()])
    write_parquet(input_dirs[1] / "one.parquet", tables.RAW_REDEMPTION_FEED, records)
    store_raw(warehouse)
    with spy_on(Table, "gather") as gather_spy, spy_on(
        upserts, "materialize"
    ) as materialize_spy:
        waiting.resolve_orphans(
            warehouse, *map(str, input_dirs), SETTINGS
        ).awaitTermination()
    captured_dfs = [
        call.args[-1]
        for call in (*gather_spy.call_args_list, *materialize_spy.call_args_list)
    ]
    assert not any("txn_id" in df.columns for df in captured_dfs)
    actual = values(
        waiting.waiting_times(warehouse.snapshot()), "txn_id", "received_at", "outcome"
    )
    assert actual == [
        ("a", load_timestamp(1), "IMMEDIATE"),
        ("b", load_timestamp(1), "WAITING"),
    ]
