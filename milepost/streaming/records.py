"""Streaming jobs that process raw records arriving as Parquet files.

State is stored in warehouse tables. There is no watermark: late-arriving records are always merged
with the existing rows, so the result does not depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.concurrency import run_concurrently
from milepost.incremental.dead_letters import add_member_dead_letters
from milepost.incremental.summary import LIVE
from milepost.operators.changes import added_rows
from milepost.operators.frames import union_all
from milepost.plans import marts, members, redemptions
from milepost.plans.layers import Layers
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.scratch import cached, materialize
from milepost.storage.upserts import replace_keys, upsert
from milepost.storage.warehouse import Snapshot, Transaction, Warehouse
from milepost.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_stream,
    read_record_stream,
)


def keep_members_current(
    warehouse: Warehouse,
    folder: str,
    settings: RunSettings,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert valid members into the staging and country tables, and quarantine invalid records."""

    def stage_and_route(tx: Transaction, valid: DataFrame) -> None:
        country_table = tables.COUNTRY_MEMBERS
        was_current = tx.is_current(country_table)
        changes = upsert(tx, tables.STG_MEMBERS, valid, members.latest_record_first())
        if was_current:
            upserted = materialize(added_rows(changes))
            replace_keys(
                tx,
                country_table,
                upserted.select("member_id"),
                marts.route_members(upserted),
            )
        else:
            tx.replace(country_table, marts.route_members(tx.read(tables.STG_MEMBERS)))
        tx.note_current(country_table)

    def process_batch(tx: Transaction, raw_members: DataFrame) -> None:
        mapping = tx.read(tables.COUNTRY_MAPPING)
        with cached(
            members.validate_members(raw_members, mapping, settings)
        ) as validated:
            run_concurrently(
                tx.spark,
                partial(add_member_dead_letters, tx, validated),
                partial(stage_and_route, tx, members.valid_records(validated)),
            )

    source = read_record_stream(warehouse.spark, folder, tables.RAW_MEMBER_FEED, pace)
    return start_stream(warehouse, "keep_members_current", source, process_batch, pace)


def keep_summary_current(
    warehouse: Warehouse,
    folder: str,
    settings: RunSettings,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each transaction's latest version and refresh the live summary after each batch.

    Member data comes from a warehouse snapshot taken when the stream starts.
    """
    profiles = Layers(warehouse.snapshot(), settings).profiles

    def process_batch(tx: Transaction, raw_redemptions: DataFrame) -> None:
        accepted = redemptions.accepted_versions(
            redemptions.validate_redemptions(raw_redemptions), profiles
        )
        versions = marts.add_fact_columns(accepted, settings.home_partner)
        order = redemptions.latest_version_first()
        LIVE.follow(tx, partial(upsert, tx, LIVE.transactions, versions, order))

    source = read_record_stream(
        warehouse.spark, folder, tables.RAW_REDEMPTION_FEED, pace
    )
    return start_stream(warehouse, "keep_summary_current", source, process_batch, pace)


def route_redemptions(
    warehouse: Warehouse,
    folder: str,
    settings: RunSettings,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each record to exactly one of three outputs: accepted, orphan or rejected.

    Member data comes from a warehouse snapshot taken when the stream starts.
    """
    member_status = materialize(Layers(warehouse.snapshot(), settings).standing)

    def process_batch(tx: Transaction, raw_redemptions: DataFrame) -> None:
        validated = redemptions.validate_redemptions(raw_redemptions)
        valid = redemptions.valid_versions(validated)
        has_member = F.isnull("orphan_reason")
        with cached(
            redemptions.with_orphan_reason(valid, member_status, validated)
        ) as routed:
            outputs = {
                tables.ACCEPTED_REDEMPTION_RECORDS: routed.where(has_member),
                tables.ORPHAN_REDEMPTION_RECORDS: routed.where(~has_member),
                tables.REJECTED_REDEMPTION_RECORDS: redemptions.rejected_redemptions(
                    validated
                ),
            }
            run_concurrently(
                tx.spark, *(partial(tx.append, *output) for output in outputs.items())
            )

    source = read_record_stream(
        warehouse.spark, folder, tables.RAW_REDEMPTION_FEED, pace
    )
    return start_stream(warehouse, "route_redemptions", source, process_batch, pace)


def routed_records(snapshot: Snapshot) -> DataFrame:
    """Union the outputs of `route_redemptions` into one typed DataFrame with route and reason."""
    rejected = snapshot.read(tables.REJECTED_REDEMPTION_RECORDS)
    raw_rejected = rejected.toDF(
        *(column.removesuffix("_raw") for column in rejected.columns)
    )
    orphans = snapshot.read(tables.ORPHAN_REDEMPTION_RECORDS)
    routes = {
        "ACCEPTED": snapshot.read(tables.ACCEPTED_REDEMPTION_RECORDS),
        "ORPHAN": orphans.withColumnRenamed("orphan_reason", "reason"),
        "QUARANTINE": redemptions.validate_redemptions(
            raw_rejected.withColumnRenamed("quarantine_reason", "reason")
        ),
    }
    combined = union_all(
        rows.withColumn("route", F.lit(route)) for route, rows in routes.items()
    )
    return combined.select(*tables.STG_REDEMPTIONS.columns, "route", "reason")
