"""Reports materialized as tables in the marts layer."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from milepost.concurrency import run_concurrently
from milepost.plans.layers import Layers
from milepost.reports import estimates, history, members
from milepost.storage import tables
from milepost.storage.declaration import Table
from milepost.storage.warehouse import Transaction

REPORT_TABLES = (
    tables.MEMBER_HISTORY,
    tables.MEMBER_REDEMPTION_PROFILE,
    tables.MONTHLY_MEMBER_SKETCHES,
)


def publish_reports(
    tx: Transaction, layers: Layers, report_tables: Collection[Table] = REPORT_TABLES
) -> None:
    """Rebuild the given report tables from `layers` and overwrite them concurrently."""

    def publish(table: Table) -> None:
        tx.replace(table, _build_report(layers, table))

    run_concurrently(tx.spark, *(partial(publish, table) for table in report_tables))


def _build_report(layers: Layers, table: Table) -> DataFrame:
    match table:
        case tables.MEMBER_HISTORY:
            return history.profile_periods(layers.assessed_members)
        case tables.MEMBER_REDEMPTION_PROFILE:
            staged = layers.read(tables.STG_MEMBERS), layers.read(
                tables.STG_REDEMPTIONS
            )
            return members.redemption_profiles(*staged)
        case tables.MONTHLY_MEMBER_SKETCHES:
            return estimates.build_monthly_sketches(layers.read(tables.REDEMPTION_FACT))
    raise ValueError(f"{table.name} is no report table.")
