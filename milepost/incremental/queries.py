"""Queries that simulate the incremental jobs on a directory of tables.

Most split the history at a cutoff date, build a baseline from the earlier rows, apply the
remaining rows, and return the resulting changes.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.incremental import corrections
from milepost.inputs import (
    LAST_QUARTER_START,
    DEFAULT_RUN_SETTINGS,
    Inputs,
    read_declared_columns,
)
from milepost.jobs.build import build_tables
from milepost.operators.changes import join_snapshots
from milepost.operators.frames import union_all
from milepost.operators.skew import flag_matches
from milepost.plans import members, redemptions
from milepost.settings import RunSettings
from milepost.sources.feeds import MEMBER_FEED
from milepost.storage import tables
from milepost.storage.declaration import Table
from milepost.storage.scratch import materialize
from milepost.storage.warehouse import Snapshot, Transaction, Warehouse


def release_quarantine_after_mapping_change(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Apply the proposed country mapping in a sandbox and return the affected member rows."""
    inputs = Inputs(spark, folder, settings)
    warehouse = inputs.build(tables.STG_MEMBERS, tables.QUARANTINE_MEMBERS)
    before = warehouse.snapshot()
    proposed_mapping_df = inputs.read(tables.PROPOSED_COUNTRY_MAPPING)
    with warehouse.transaction() as tx:
        corrections.change_mapping(tx, proposed_mapping_df, settings)
    return corrections.get_mapping_change_impact(before, warehouse.snapshot(), settings)


def _replay(
    warehouse: Warehouse, jobs: Sequence[Callable[[Transaction], object]]
) -> list[Snapshot]:
    """Run the jobs sequentially and return the warehouse snapshot taken after each one."""
    snapshots = []
    for job in jobs:
        with warehouse.transaction() as tx:
            job(tx)
        snapshots.append(warehouse.snapshot())
    return snapshots


def _with_run_numbers(snapshots: Sequence[Snapshot], table: Table) -> DataFrame:
    """Return the final snapshot's rows with the runs that inserted and last updated each row."""
    key_cols = list(table.key)
    history_df = union_all(
        snapshot.read(table).select(
            *key_cols, table.stamp, F.lit(run_number).alias("run")
        )
        for run_number, snapshot in enumerate(snapshots, start=1)
    )
    run_numbers_df = history_df.groupBy(*key_cols).agg(
        F.min("run").alias("first_run"),
        F.max_by("run", F.struct(table.stamp, -F.col("run"))).alias("last_run"),
    )
    return read_declared_columns(snapshots[-1], table).join(run_numbers_df, key_cols)


def _with_changes(
    before: Snapshot, after: Snapshot, table: Table, *tracked_cols: str
) -> DataFrame:
    """Return the table's rows with their change type and the previous values of `tracked_cols`."""
    old_row, new_row = F.col("before"), F.col("after")

    def get_lineage(row: Column) -> Column:
        return F.struct(
            *(row[name] for name in members.LINEAGE_COLUMNS if name in table.columns)
        )

    change_type = (
        F.when(old_row.isNull(), "INSERTED")
        .when(get_lineage(old_row) == get_lineage(new_row), "UNCHANGED")
        .otherwise("UPDATED")
    )
    previous_cols = (
        old_row[column].alias(f"previous_{column}") for column in tracked_cols
    )
    joined_df = join_snapshots(
        read_declared_columns(before, table),
        read_declared_columns(after, table),
        table.key,
    )
    return joined_df.select("after.*", change_type.alias("change"), *previous_cols)
