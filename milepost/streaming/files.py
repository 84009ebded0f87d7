"""Streaming ingestion of feed files into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.flatten import merge_documents
from milepost.jobs.landing import land_watched_files
from milepost.sources.feeds import MEMBER_FEED, REDEMPTION_FEED
from milepost.sources.inbox import Inbox
from milepost.storage.warehouse import Transaction, Warehouse
from milepost.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream


def land_members(
    warehouse: Warehouse, inbox: Inbox, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest and log each member file exactly once, as it arrives."""

    def process_batch(tx: Transaction, files: DataFrame) -> None:
        land_watched_files(tx, MEMBER_FEED, inbox, files)

    source = inbox.watch(warehouse.spark, **pace.limits)
    return start_stream(warehouse, "land_members", source, process_batch, pace)


def merge_redemption_documents(
    warehouse: Warehouse, inbox: Inbox, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest and log each redemption file once, upserting transactions into the flattened table."""

    def process_batch(tx: Transaction, files: DataFrame) -> None:
        land_watched_files(tx, REDEMPTION_FEED, inbox, files)
        merge_documents(tx)

    source = inbox.watch(warehouse.spark, **pace.limits)
    return start_stream(
        warehouse, "merge_redemption_documents", source, process_batch, pace
    )
