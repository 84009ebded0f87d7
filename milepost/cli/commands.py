"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.incremental import corrections
from milepost.incremental.intraday import extend_quarantine, run_intraday
from milepost.jobs import build as building
from milepost.jobs.daily import run_daily
from milepost.jobs.feed_runs import run_member_feed, run_redemption_feed
from milepost.jobs.landing import land_feeds
from milepost.plans.layers import Layers
from milepost.quality import suite
from milepost.registry import QUERIES
from milepost.reports import history, publishing
from milepost.settings import RunSettings
from milepost.sources.feeds import FEEDS, MEMBER_FEED, REDEMPTION_FEED, Feed
from milepost.sources.inbox import Inbox
from milepost.sources.mapping import read_mapping_file
from milepost.storage import catalog, tables, upserts
from milepost.storage.files import Folder
from milepost.storage.warehouse import Warehouse
from milepost.streaming import files, records, waiting
from milepost.streaming.runner import TriggerConfig

# Exit code for a run that completed with at least one failed data test.
TESTS_FAILED = 3

# Map each stream name to its start function and its source feeds.
FILE_STREAM_JOBS = {
    "land-members": (files.land_members, MEMBER_FEED),
    "merge-documents": (files.merge_redemption_documents, REDEMPTION_FEED),
}
RECORD_STREAM_JOBS = {
    "current-members": (records.keep_members_current, [MEMBER_FEED]),
    "route-redemptions": (records.route_redemptions, [REDEMPTION_FEED]),
    "live-summary": (records.keep_summary_current, [REDEMPTION_FEED]),
    "resolve-orphans": (waiting.resolve_orphans, FEEDS),
}


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid for the command."""


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments passed to each command handler."""

    spark: SparkSession
    args: Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.folder)

    @property
    def settings(self) -> RunSettings:
        return RunSettings(
            self.args.run_date, self.args.home_partner, self.args.lenient
        )

    @property
    def inboxes(self) -> dict[Feed, Inbox]:
        """The inboxes specified on the command line. At least one is required."""
        inbox_by_feed = {
            feed: self.inbox(feed) for feed in FEEDS if getattr(self.args, feed.name)
        }
        if not inbox_by_feed:
            raise UsageError("Name an inbox with --members or --redemptions.")
        return inbox_by_feed

    def inbox(self, feed: Feed) -> Inbox:
        """Return a feed's inbox, or raise `UsageError` if it was not specified."""
        folder = getattr(self.args, feed.name)
        if not folder:
            raise UsageError(f"--{feed.name} is required here.")
        return Inbox(folder)

    def deliver(self, df: DataFrame) -> None:
        """Write the result to `--output` as Parquet if set; otherwise print its first rows."""
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.show, truncate=False)


def adopt(call: Call) -> None:
    """Add an export's source tables to the warehouse without copying the data."""
    export_dir = Folder(call.spark, call.args.export)
    exported_tables = [
        table
        for table in tables.SOURCE_TABLES
        if export_dir.has(f"{table.name}.parquet")
    ]
    if not exported_tables:
        raise UsageError(f"{export_dir.path} holds no source table.")
    with call.warehouse.transaction() as tx:
        for table in exported_tables:
            if tx.holds(table):
                raise UsageError(f"The warehouse already has {table.qualified_name}.")
            tx.adopt(table, [f"{export_dir.path}/{table.name}.parquet"])


def load_mapping(call: Call) -> None:
    """Overwrite the country mapping from a CSV file."""
    with call.warehouse.transaction() as tx:
        building.load_mapping(tx, call.args.csv)


def change_mapping(call: Call) -> None:
    """Replace the country mapping, revalidate all members, and show the affected rows."""
    before = call.warehouse.snapshot()
    with call.warehouse.transaction() as tx:
        corrections.change_mapping(
            tx, read_mapping_file(call.spark, call.args.csv), call.settings
        )
    call.deliver(corrections.get_mapping_change_impact(before, tx, call.settings))


def land(call: Call) -> None:
    """Ingest and log the feed files that have not been loaded yet."""
    with call.warehouse.transaction() as tx:
        loads_df = land_feeds(tx, call.inboxes, call.args.force)
    call.deliver(loads_df.orderBy("action", "target_table", "source_file_name"))


def build(call: Call) -> None:
    """Build all tables from the raw layer, or only the selected layers or tables."""
    with call.warehouse.transaction() as tx:
        if call.args.table:
            target_tables = [tables.BY_NAME[name] for name in call.args.table]
            building.build_tables(tx, call.settings, target_tables)
        else:
            building.build_layers(
                tx, call.settings, call.args.layer or building.BUILT_LAYERS
            )
    call.deliver(building.compute_table_totals(tx).orderBy("layer", "table_name"))


def test(call: Call) -> int:
    """Run the data tests, store their outcomes and violations, and show failures first."""
    with call.warehouse.transaction() as tx:
        outcomes_df = suite.run_data_tests(tx, call.args.group or suite.TEST_GROUPS)
    call.deliver(
        outcomes_df.drop("tested_at").orderBy("passed", "test_group", "table_name")
    )
    return _get_exit_code(outcomes_df)


def daily(call: Call) -> int:
    """Ingest both feeds, then rebuild and test every layer, resuming any interrupted run."""
    run_daily(
        call.warehouse,
        call.inbox(MEMBER_FEED),
        call.inbox(REDEMPTION_FEED),
        call.settings,
    )
    outcomes_df = call.warehouse.read(tables.DATA_TEST_OUTCOMES)
    call.deliver(suite.summarise_outcomes(outcomes_df).orderBy("test_group"))
    return _get_exit_code(outcomes_df)


def intraday(call: Call) -> None:
    """Ingest new files and update every layer incrementally."""
    with call.warehouse.transaction() as tx:
        run_intraday(tx, call.inboxes, call.settings)


def quarantine(call: Call) -> None:
    """Ingest new files from any specified inboxes and append to the dead-letter tables."""
    inboxes = (
        call.inboxes if any(getattr(call.args, feed.name) for feed in FEEDS) else {}
    )
    with call.warehouse.transaction(call.args.run_time) as tx:
        extend_quarantine(tx, inboxes, call.settings)


def run_feed(call: Call) -> None:
    """Ingest a feed and rebuild its downstream tables."""
    job_by_feed = {MEMBER_FEED: run_member_feed, REDEMPTION_FEED: run_redemption_feed}
    with call.warehouse.transaction() as tx:
        for feed, inbox in call.inboxes.items():
            job_by_feed[feed](tx, inbox, call.settings)


def replay_orphans(call: Call) -> None:
    """Move orphan redemptions whose member is now valid to the staging table."""
    before = call.warehouse.snapshot()
    with call.warehouse.transaction() as tx:
        corrections.replay_orphans(tx, call.settings)
    call.deliver(corrections.get_orphan_replay_outcomes(before, tx))


def publish_reports(call: Call) -> None:
    """Rebuild the member history, the member mart and the monthly member sketches."""
    with call.warehouse.transaction() as tx:
        publishing.publish_reports(tx, Layers(tx, call.settings))


def backfill(call: Call) -> None:
    """Backfill member snapshots for all past month ends, or overwrite the selected ones."""
    with call.warehouse.transaction() as tx:
        assessed_df = Layers(tx, call.settings).assessed_members
        history.backfill_month_ends(tx, assessed_df, call.args.month_end)


def stream(call: Call) -> None:
    """Run a streaming job on all available data, or with --interval until it is stopped."""
    trigger = TriggerConfig(
        call.args.interval, max_batch_bytes=call.args.max_batch_bytes
    )
    if call.args.name in FILE_STREAM_JOBS:
        start_stream, feed = FILE_STREAM_JOBS[call.args.name]
        streaming_query = start_stream(call.warehouse, call.inbox(feed), trigger)
    else:
        start_stream, feeds = RECORD_STREAM_JOBS[call.args.name]
        folders = [call.inbox(feed).folder for feed in feeds]
        streaming_query = start_stream(call.warehouse, *folders, call.settings, trigger)
    try:
        streaming_query.awaitTermination()
    finally:
        streaming_query.stop()


def query(call: Call) -> None:
    """Run a named query against a warehouse or an export without modifying it."""
    query_func = QUERIES[call.args.name]
    query_params = inspect.signature(query_func).parameters
    parser_by_type = {date: date.fromisoformat, int: int, str: str}
    kwargs = {"settings": call.settings} if "settings" in query_params else {}
    for assignment in call.args.set:
        name, _, raw_value = assignment.partition("=")
        if (
            name == "folder"
            or name not in query_params
            or query_params[name].annotation not in parser_by_type
        ):
            raise UsageError(f"{call.args.name} has no parameter {name!r}.")
        try:
            kwargs[name] = parser_by_type[query_params[name].annotation](raw_value)
        except ValueError as error:
            raise UsageError(f"Cannot read {assignment!r}: {error}") from error
    call.deliver(query_func(call.spark, call.args.folder, **kwargs))


def sql(call: Call) -> None:
    """Run a SQL statement with each stored table available as a temp view of the same name."""
    snapshot = call.warehouse.snapshot()
    for table in filter(snapshot.holds, tables.BY_NAME.values()):
        snapshot.read(table).createOrReplaceTempView(table.name)
    call.deliver(call.spark.sql(call.args.statement))


def register(call: Call) -> None:
    """Register the latest published tables in the session catalog, one database per layer."""
    for view in catalog.register_tables(call.warehouse.snapshot(), call.args.prefix):
        print(view)


def compact(call: Call) -> None:
    """Compact a table's small files."""
    with call.warehouse.transaction() as tx:
        upserts.compact(tx, tables.BY_NAME[call.args.table])


def superseded(call: Call) -> None:
    """List the data directories that the latest release no longer references."""
    for path in call.warehouse.superseded_segments():
        print(path)


def _get_exit_code(outcomes_df: DataFrame) -> int:
    return 0 if outcomes_df.where("NOT passed").isEmpty() else TESTS_FAILED
