"""End-to-end CLI tests, from synthetic feed files to reports."""

import pytest

from milepost.cli.commands import TESTS_FAILED
from milepost.cli.main import main
from milepost.registry import QUERIES
from milepost.reports.publishing import REPORT_TABLES
from milepost.storage import tables
from tests.support.rows import (
    HEADER,
    deliver,
    make_document_line,
    make_member_line,
    values,
)


@pytest.fixture
def run(warehouse, capsys):
    """Provide a runner that executes a command, checks its exit status and returns its output."""

    def run_command(command, *args, status=0):
        assert main([command, warehouse.root, *map(str, args)]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def mapping(tmp_path):
    deliver(
        tmp_path / "mapping.csv", ",".join(tables.COUNTRY_MAPPING.columns), "USA,USA,"
    )
    return tmp_path / "mapping.csv"


def test_queries_command_lists_registered_queries(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_pipeline_end_to_end(run, warehouse, mapping, tmp_path):
    members_dir = tmp_path / "members"
    redemptions_dir = tmp_path / "redemptions"
    deliver(
        members_dir / "1.txt",
        HEADER,
        make_member_line("1"),
        make_member_line("2", country="Bharat"),
    )
    deliver(
        redemptions_dir / "1.json",
        make_document_line("T1", "1"),
        make_document_line("T2", "2"),
    )
    run("load-mapping", mapping)
    run(
        "daily",
        "--members",
        members_dir,
        "--redemptions",
        redemptions_dir,
        "--run-date",
        "2030-01-01",
    )
    assert "|45 |" in run("sql", "SELECT age FROM table_usa")
    assert "SKIPPED" in run("land", "--members", members_dir)

    deliver(
        mapping, ",".join(tables.COUNTRY_MAPPING.columns), "USA,USA,", "BHARAT,IND,"
    )
    assert "RELEASED" in run("change-mapping", mapping)
    assert "RELEASED" in run("replay-orphans")
    run("build", "--layer", "marts")
    report = run("query", "top_members_by_country", "--set", "places=1")
    assert "IND" in report and "USA" in report

    run("publish-reports")
    assert [warehouse.read(table).count() for table in REPORT_TABLES] == [2, 2, 2]
    assert "cli_marts.table_india" in run("register", "--prefix", "cli_")
    assert tables.COUNTRY_MAPPING.folder in run("superseded")


def test_streaming_and_batch_ingestion_of_same_feed(run, warehouse, mapping, tmp_path):
    run("load-mapping", mapping)
    deliver(tmp_path / "in" / "1.txt", HEADER, make_member_line("1"))
    run("stream", "land-members", "--members", tmp_path / "in")
    deliver(tmp_path / "in" / "2.txt", HEADER, make_member_line("2"))
    run("run-feed", "--members", tmp_path / "in")
    run("compact", "raw_member_feed")
    run("backfill")
    assert len(warehouse.read(tables.RAW_MEMBER_FEED).inputFiles()) == 1
    assert values(warehouse.read(tables.COUNTRY_TABLES["USA"]), "member_id") == [
        "1",
        "2",
    ]
    assert max(values(warehouse.read(tables.MONTH_END_MEMBERS), "members")) == 2


def test_adopted_export_supports_data_tests_and_queries(spark, run, samples, tmp_path):
    run("adopt", samples / "sf0.001")
    assert "unique" in run("test", "--group", "raw", status=TESTS_FAILED)
    run("query", "verify_landing_counts", "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2
    run("quarantine", "--run-time", "2025-01-15T06:00")
    assert "06:00:00" in run("sql", "SELECT max(detected_at) FROM orphan_redemptions")
    assert "already has" in run("adopt", samples / "sf0.001", status=1)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["land"], "Name an inbox"),
        (["daily", "--members", "in"], "--redemptions is required"),
        (
            ["build", "--table", "stg_members"],
            "RAW.RAW_MEMBER_FEED has not been loaded",
        ),
        (
            ["query", "top_members_by_country", "--set", "colour=red"],
            "no parameter 'colour'",
        ),
        (["query", "top_members_by_country", "--set", "places=ten"], "Cannot read"),
    ],
)
def test_invalid_usage_prints_error_message(run, arguments, complaint):
    assert complaint in run(*arguments, status=1)
