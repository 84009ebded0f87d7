"""Query plans avoid unnecessary scans and shuffles."""

import re
from datetime import date

import pytest

from milepost.inputs import DEFAULT_RUN_SETTINGS, Inputs, open_tables
from milepost.jobs.queries import type_redemption_rows
from milepost.plans.layers import Layers
from milepost.plans.redemptions import valid_versions
from milepost.quality.queries import country_code_coverage
from milepost.reports.queries import monthly_partner_trend
from milepost.reports.redemptions import country_slice
from milepost.storage import tables
from tests.support.plans import get_physical_plan


@pytest.fixture(scope="module")
def export(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def with_fact(spark, export):
    return Inputs(spark, export).build(tables.REDEMPTION_FACT)


@pytest.mark.parametrize("query", [type_redemption_rows])
def test_row_level_transforms_avoid_shuffles_joins_and_python_udfs(
    spark, export, query
):
    assert not re.search(
        "Exchange|Join|Python", get_physical_plan(query(spark, export))
    )


def test_scan_prunes_unused_columns(spark, export):
    plan = get_physical_plan(country_code_coverage(spark, export))
    assert "ReadSchema: struct<member_id:string,country:string>" in plan


def test_load_filter_is_pushed_down_to_scan(spark, export):
    layers = Layers(
        open_tables(spark, export),
        DEFAULT_RUN_SETTINGS,
        loads="source_file_name = 'one'",
    )
    for df in (
        valid_versions(layers.assessed_redemptions),
        layers.read(tables.STG_MEMBERS),
    ):
        assert "EqualTo(source_file_name,one)" in get_physical_plan(df)


def test_orphan_build_reuses_the_staging_join(spark, export):
    staged_warehouse = Inputs(spark, export).build(
        tables.STG_MEMBERS, tables.STG_REDEMPTIONS
    )
    files = (
        Layers(staged_warehouse.snapshot(), DEFAULT_RUN_SETTINGS)
        .derive(tables.ORPHAN_REDEMPTIONS)
        .inputFiles()
    )
    assert files and not any(tables.RAW_REDEMPTION_FEED.name in file for file in files)


def test_summary_scans_each_feed_once(spark, export):
    plan = get_physical_plan(Inputs(spark, export).read(tables.COUNTRY_SUMMARY))
    assert (
        plan.count("raw_redemption_feed.parquet")
        == plan.count("raw_member_feed.parquet")
        == 1
    )
    assert "agent_name" not in plan


def test_join_is_salted_above_the_broadcast_threshold(spark, export, large_data_plans):
    plan = get_physical_plan(Inputs(spark, export).read(tables.COUNTRY_SUMMARY))
    assert "Broadcast" not in plan and "_salt" in plan


def test_country_slice_prunes_country_and_month_partitions(with_fact):
    fact_df = with_fact.read(tables.REDEMPTION_FACT)
    plan = get_physical_plan(
        country_slice(fact_df, "IND", date(2024, 7, 15), date(2024, 9, 30))
    )
    (partition_filters,) = re.findall("PartitionFilters: .*", plan)
    assert all(
        bound in partition_filters for bound in ("IND", "2024-07-01", "2024-09-30")
    )
    assert "GreaterThanOrEqual(txn_date,2024-07-15)" in plan


def test_warehouse_report_reads_only_the_stored_fact_table(spark, with_fact):
    files = monthly_partner_trend(spark, with_fact.root).inputFiles()
    assert files and all(tables.REDEMPTION_FACT.folder in file for file in files)
