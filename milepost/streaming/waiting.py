"""Stream both feeds and buffer each redemption until a valid record for its member arrives.

Pending redemptions never expire, so a stream-stream join would keep every record of both feeds in
executor state indefinitely. State is stored in tables instead, where data stewards can query it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.concurrency import run_concurrently
from milepost.operators.frames import union_all
from milepost.operators.skew import lookup
from milepost.plans import members, redemptions
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.declaration import Table
from milepost.storage.scratch import materialize
from milepost.storage.upserts import upsert
from milepost.storage.warehouse import Snapshot, Transaction, Warehouse
from milepost.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_stream,
    read_record_stream,
)


def resolve_orphans(
    warehouse: Warehouse,
    member_folder: str,
    redemption_folder: str,
    settings: RunSettings,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream both feeds and release pending redemptions once their member has a valid record."""

    def read_tagged_stream(folder: str, table: Table) -> DataFrame:
        records = read_record_stream(warehouse.spark, folder, table, pace)
        return records.withColumn("feed", F.lit(table.name))

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        raw_members, raw_redemptions = (
            batch.where(F.col("feed") == table.name).select(table.columns)
            for table in (tables.RAW_MEMBER_FEED, tables.RAW_REDEMPTION_FEED)
        )
        _upsert_clean_members(tx, raw_members, settings)
        _hold_or_release(tx, raw_redemptions)

    source = union_all(
        [
            read_tagged_stream(member_folder, tables.RAW_MEMBER_FEED),
            read_tagged_stream(redemption_folder, tables.RAW_REDEMPTION_FEED),
        ]
    )
    return start_stream(warehouse, "resolve_orphans", source, process_batch, pace)


def waiting_times(snapshot: Snapshot) -> DataFrame:
    """Return the outcome and number of days waited for each redemption and member pair.

    Uses ingestion timestamps rather than batch order, so late-arriving files correct the result.
    """
    received = snapshot.read(tables.RELEASED_REDEMPTIONS).unionByName(
        snapshot.read(tables.WAITING_REDEMPTIONS)
    )
    clean_at = F.col("member_clean_at")
    received_at = F.col("received_at")
    was_delayed = clean_at > received_at
    outcome = (
        F.when(was_delayed, "RELEASED")
        .when(~was_delayed, "IMMEDIATE")
        .otherwise("WAITING")
    )
    days_waited = F.when(was_delayed, F.datediff(clean_at, received_at)).when(
        ~was_delayed, 0
    )
    return lookup(
        received, snapshot.read(tables.MEMBERS_CLEAN_SINCE), "member_id", "left"
    ).select(
        *received.columns,
        clean_at,
        outcome.alias("outcome"),
        days_waited.alias("days_waited")
    )


def _upsert_clean_members(
    tx: Transaction, raw_members: DataFrame, settings: RunSettings
) -> None:
    validated = members.validate_members(
        raw_members, tx.read(tables.COUNTRY_MAPPING), settings
    )
    clean_timestamps = members.valid_records(validated).select(
        "member_id", F.col("ingestion_timestamp").alias("member_clean_at")
    )
    upsert(tx, tables.MEMBERS_CLEAN_SINCE, clean_timestamps, ["member_clean_at"])


def _hold_or_release(tx: Transaction, raw_redemptions: DataFrame) -> None:
    pending_table = tables.WAITING_REDEMPTIONS
    incoming = redemptions.valid_versions(
        redemptions.validate_redemptions(raw_redemptions)
    ).select(*pending_table.key, F.col("ingestion_timestamp").alias("received_at"))
    candidates = incoming.unionByName(tx.read_or_empty(pending_table))
    flagged = materialize(
        redemptions.with_clean_member_flag(
            candidates, tx.read(tables.MEMBERS_CLEAN_SINCE)
        )
    )
    released = flagged.where("has_clean_member")
    pending = (
        flagged.where("NOT has_clean_member")
        .groupBy(*pending_table.key)
        .agg(F.min("received_at").alias("received_at"))
    )
    run_concurrently(
        tx.spark,
        lambda: upsert(
            tx,
            tables.RELEASED_REDEMPTIONS,
            released,
            ["received_at"],
            stored_batch=True,
        ),
        # Every batch overwrites all pending rows, so repartitioning by day would save no rewrites.
        lambda: tx.replace(pending_table, pending, gathered=True),
    )
