"""Approximate aggregates stay within their error bounds of the exact pandas results."""

from itertools import product

import pytest

from milepost.definitions import resolve_definition
from milepost.quality.queries import approx_feed_profile
from milepost.reports import queries
from tests.support.awkward import EdgeCaseRecordGenerator
from tests.support.sql import connect_duckdb


@pytest.fixture(scope="module", params=["sample", "awkward"])
def export(request, samples, tmp_path_factory):
    if request.param == "sample":
        return samples / "sf0.1"
    export_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseRecordGenerator().write_export(export_dir)
    return export_dir


@pytest.fixture(scope="module")
def fact(export):
    return run_exact_query(export, resolve_definition("member_redemption_fact"))


def run_exact_query(export, sql):
    with connect_duckdb(export) as connection:
        return connection.sql(sql).df()


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_distinct_members_at_every_grouping_level(spark, export, fact):
    months = fact.txn_date.dt.strftime("%Y-%m")
    all_labels = fact.txn_id.map(lambda _: "ALL")
    grouping_sets = product(
        [months, months.str[:4], all_labels],
        [fact.member_country, all_labels],
        [fact.partner_type, all_labels],
    )
    expected = {
        key: (len(member_ids), approx_count(member_ids.nunique()))
        for grouping_set in grouping_sets
        for key, member_ids in fact.member_id.groupby(list(grouping_set))
    }
    rows = queries.approx_summary_members(spark, str(export)).collect()
    assert {row[:3]: row[3:] for row in rows} == expected


def test_approx_percentiles_are_within_rank_tolerance(spark, export, fact):
    groups = fact.groupby(
        ["member_country", "partner_type", "redemption_status"]
    ).miles_redeemed
    rows = queries.approx_miles_percentiles(spark, str(export)).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups.groups)
    for row in rows:
        miles = groups.get_group(row[:3])
        assert row.transactions == len(miles)
        assert row.p50_miles <= row.p90_miles <= row.p99_miles
        for quantile, value in {
            0.5: row.p50_miles,
            0.9: row.p90_miles,
            0.99: row.p99_miles,
        }.items():
            assert (miles == value).any()
            assert (miles < value).sum() <= (quantile + 0.005) * len(miles) + 1
            assert (miles <= value).sum() >= (quantile - 0.005) * len(miles) - 1


def test_hot_members_are_detected_with_counts_within_tolerance(spark, export):
    ids = run_exact_query(
        export, "SELECT member_id FROM raw_redemption_feed"
    ).member_id.str.strip(" ")
    counts = ids[ids != ""].value_counts()
    total = counts.sum()
    rows = queries.approx_hot_members(spark, str(export)).collect()
    assert (
        {row.member_id for row in rows}
        >= set(counts[counts >= 0.005 * total].index)
        != set()
    )
    for row in rows:
        assert row.total_rows == total
        assert counts[row.member_id] >= 0.004 * total
        assert row.approx_rows == pytest.approx(
            counts[row.member_id], abs=0.001 * total
        )


def test_column_profile(spark, export):
    rows = approx_feed_profile(spark, str(export)).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 18
    for row in rows:
        column = run_exact_query(
            export, f"SELECT {row.column_name} AS text FROM {row.table_name}"
        ).text
        non_null = column.dropna()
        assert row[2:] == (
            len(column),
            len(column) - len(non_null),
            (non_null.str.strip(" ") == "").sum(),
            non_null.str.len().max(),
            approx_count(non_null.nunique()),
        )
